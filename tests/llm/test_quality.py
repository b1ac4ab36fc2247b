"""Test quality metrics against a pure Python reference, and host filtering on synthetic hosts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_words,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.comparison import collect_sorted_rows
from tillsight.llm.documents import url_host
from tillsight.llm.quality import (
    fit_beta_prior,
    drop_low_quality,
    evaluate_document_quality,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = ascii_words(text)
    lines = [line for line in (text or "").split("\n") if ascii_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, t in enumerate(trigrams)
        if counts[t] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    random_texts = ["".join(rng.choices("ab#  \n\t", k=n)) for n in range(0, 400, 5)]
    half_repeated = f"{prose(1, 25)} {prose(2, 50)} {prose(1, 25)}"
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        half_repeated,
        prose(3, 49),
        "la di da\n" * 60_000,
    ]
    quality_df = evaluate_document_quality(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(quality_df, "doc_id", *METRIC_COLUMNS) == [
        (n, *reference_metrics(t)) for n, t in enumerate(texts)
    ]


def test_drops_low_quality_host_but_not_host_with_small_sample(spark, no_broadcasts):
    host_stats = {f"fine{n}": (40, 2 + n % 3) for n in range(30)}
    host_stats |= {"junk": (60, 54), "unlucky": (3, 2), None: (30, 29)}
    pages = [
        (host, n < n_failed)
        for host, (size, n_failed) in host_stats.items()
        for n in range(size)
    ]
    rows = [
        (n, "$$$" if failed else prose(n, 60), "en", host)
        for n, (host, failed) in enumerate(pages)
    ]
    df = with_conflicting_columns(documents(spark, [*rows, rows[-1], (None, None)]))
    filtered_df = drop_low_quality(df)
    assert filtered_df.columns == df.columns
    host_counts = Counter(row.source for row in filtered_df.collect())
    assert [host_counts[host] for host in ("fine0", "junk", "unlucky", None)] == [
        38,
        0,
        1,
        2,
    ]


def test_no_host_is_dropped_when_failure_rates_are_uniform(spark):
    rows = [(n, prose(n, 5 if n % 5 else 60), "en", f"host{n % 3}") for n in range(150)]
    assert drop_low_quality(documents(spark, rows)).count() == 30


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 80, 4000)
    rows = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(3, 12, len(sizes))).tolist()
    )
    prior = fit_beta_prior(
        spark.createDataFrame(rows, "n_documents long, n_failed long")
    )
    assert prior == pytest.approx((0.2, 15), rel=0.1)


def test_parses_hosts_from_urls(spark):
    urls = ["https://user@WWW.Example.com:80/a?b", "//example.org", "no host", None]
    df = spark.createDataFrame(enumerate(urls), "doc_id long, url string")
    quality_df = evaluate_document_quality(
        df.withColumn("text", F.lit("short")), url_host()
    )
    hosts = [host for _, host in collect_sorted_rows(quality_df, "doc_id", "host")]
    assert hosts == ["www.example.com", "example.org", None, None]


def test_handles_empty_input(spark):
    assert drop_low_quality(documents(spark, [])).isEmpty()
