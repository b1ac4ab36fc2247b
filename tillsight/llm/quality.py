"""Quality rules for documents, and verdicts on the hosts that they come from.

A host's rate of rule failures is shrunk towards the corpus by a beta prior that is estimated from
all hosts. A few bad pages therefore do not condemn a small host, while a host that mostly serves
junk loses even the pages that slip through the rules. Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.documents import (
    WORD,
    document_key,
    join_by_key,
    sanitize_text,
    words,
)
from tillsight.plans.evaluation import evaluate_once, let
from tillsight.plans.joins import lookup_join
from tillsight.plans.scratch import materialize, materialize_as_parquet

SYMBOL_PATTERN = r"[#*$%&|<>]"
NGRAM_SIZE = 3

# The prior counts as this many documents at least, like a uniform one, and at most.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """The limits that a document and its host must keep. Percentages are of words or of lines.

    A host's share of passing documents must be at least `min_host_yield` times that of the corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 20
    max_dup_line_percent: int = 50
    min_host_yield: float = 0.5


def evaluate_document_quality(
    documents: DataFrame,
    host: Column | None = None,
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """One row per input row: its measures, its host's shrunk failure rate, and if it is `kept`.

    `base_failed` marks a text that is too short or mostly repeats itself, and `rules_failed` also
    one that is full of symbols or duplicate lines. A document is kept if it fails no rule and its
    host is not rejected. `host` defaults to the column `source`; see `url_host` for web pages.

    A null text has no words, so it fails. Documents with a null host have nothing in common: they
    get no host verdict and stand on the rules alone. Repeated rows all count and fare alike.
    """
    host = F.col("source") if host is None else host
    measured = materialize_as_parquet(
        _with_failure_flags(_compute_quality_metrics(documents, host), rules), "quality"
    )
    verdicts = evaluate_host_quality(measured, rules.min_host_yield)
    judged = lookup_join(
        measured, verdicts.drop("n_documents", "n_failed"), "origin", "left"
    )
    judged = judged.fillna({"host_rejected": False})
    kept = ~F.col("rules_failed") & ~F.col("host_rejected")
    return judged.select("doc_key.doc_id", "origin.host", "*", kept.alias("kept")).drop(
        "origin"
    )


def drop_low_quality(
    documents: DataFrame,
    host: Column | None = None,
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """The rows that `judge_documents` keeps, with all their columns."""
    host = F.col("source") if host is None else host
    rejected = evaluate_document_quality(documents, host, rules).filter(~F.col("kept"))
    keys = materialize(rejected.select("doc_key").distinct())
    return join_by_key(documents, document_key(host=host), keys, "left_anti")


def evaluate_host_quality(measured: DataFrame, min_yield: float) -> DataFrame:
    """For each `origin`, the posterior mean of its failure rate and whether that is too high."""
    hosts = materialize(
        measured.filter(F.col("origin.host").isNotNull())
        .groupBy("origin")
        .agg(
            F.count("*").alias("n_documents"),
            F.count_if("rules_failed").alias("n_failed"),
        )
    )
    mean, strength = fit_beta_prior(hosts)
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_documents") + strength)
    rejected = 1 - rate < min_yield * (1 - mean)
    return hosts.withColumns({"host_failure_rate": rate, "host_rejected": rejected})


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The mean and the strength (alpha + beta) of the hosts' rates, by the method of moments.

    The spread of the observed rates beyond binomial noise gives the correlation of failures within
    a host, which is 1 / (strength + 1) (Kleinman, 1973).
    """
    n = F.col("n_documents").cast("double")
    failed = F.col("n_failed").cast("double")
    n_hosts, total, total_failed, squares, weighted = hosts.agg(
        F.count("*"), F.sum(n), F.sum(failed), F.sum(n * n), F.sum(failed * failed / n)
    ).first()
    mean = total_failed / total if n_hosts else 0.0
    if n_hosts < 2 or total == n_hosts or mean in (0.0, 1.0):
        return mean, MAX_PRIOR_STRENGTH
    spread = (weighted - total * mean**2) / (mean * (1 - mean))
    correlation = (spread - (n_hosts - 1)) / (total - squares / total - (n_hosts - 1))
    strength = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_STRENGTH
    return mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)


def _compute_quality_metrics(documents: DataFrame, host: Column) -> DataFrame:
    lines = F.filter(F.split(sanitize_text(), "\n"), lambda line: line.rlike(WORD))
    parts = documents.select(
        document_key(host=host).alias("doc_key"),
        F.regexp_count(sanitize_text(), F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
        evaluate_once(F.struct(words().alias("words"), lines.alias("lines"))).alias(
            "parts"
        ),
    )
    measures = {
        "n_words": F.size("parts.words"),
        "word_chars": F.length(F.array_join("parts.words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("parts.lines"),
        "n_dup_lines": F.size("parts.lines") - F.size(F.array_distinct("parts.lines")),
        "n_repeat_words": let(F.col("parts.words"), _count_repeated_words),
    }
    return parts.select(
        "doc_key",
        F.struct("doc_key.host").alias("origin"),
        F.inline(
            F.array(F.struct(*(v.cast("long").alias(k) for k, v in measures.items())))
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Sorting puts equal windows side by side."""
    n_windows = F.size(words) - (NGRAM_SIZE - 1)

    def window_at(start: Column) -> Column:
        text = F.concat_ws(" ", *(words[start + step] for step in range(NGRAM_SIZE)))
        return F.struct(text.alias("text"), start.alias("start"))

    def covered(windows: Column) -> Column:
        later = F.sequence(F.lit(1), n_windows - 1)
        repeats = F.filter(
            later, lambda at: windows[at]["text"] == windows[at - 1]["text"]
        )
        pairs = F.transform(
            repeats, lambda at: F.array(windows[at - 1], windows[at])["start"]
        )
        starts = F.array_distinct(F.flatten(pairs))
        places = F.transform(
            starts, lambda start: F.sequence(start, start + (NGRAM_SIZE - 1))
        )
        return F.size(F.array_distinct(F.flatten(places)))

    in_order = F.sort_array(F.transform(F.sequence(F.lit(0), n_windows - 1), window_at))
    return F.when(n_windows > 1, let(in_order, covered)).otherwise(0)


def _with_failure_flags(measured: DataFrame, rules: QualityThresholds) -> DataFrame:
    def above(part: str, percent: int, whole: str) -> Column:
        return 100 * F.col(part) > percent * F.col(whole)

    short = F.col("n_words") < rules.min_words
    base = short | above("n_repeat_words", rules.max_repeat_percent, "n_words")
    symbols = above("n_symbols", rules.max_symbol_percent, "n_words")
    lines = above("n_dup_lines", rules.max_dup_line_percent, "n_lines")
    return measured.withColumns(
        {"base_failed": base, "rules_failed": base | symbols | lines}
    )
