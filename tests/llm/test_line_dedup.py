"""Test line deduplication against a brute-force, dictionary-based implementation."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support.comparison import collect_sorted_rows
from tillsight.llm.line_dedup import drop_repeated_lines, find_candidate_duplicates


def brute_force_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids[normalize(line)].add(-1 if doc_id is None else doc_id)
    owner_ids = {
        key: max(ids)
        for key, ids in doc_ids.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if owner_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("joins", ["spark", "no_broadcasts"])
def test_line_dedup_matches_brute_force(spark, request, joins):
    request.getfixturevalue(joins)
    rng = random.Random(0)
    pool = [prose(n, 5) for n in range(150)] + [
        "x" * 19,
        "y" * 20,
        "😀" * 19,
        "É" * 20,
        "é" * 20,
    ]

    def make_line():
        return rng.choice([str, str.upper, " \t{}\r".format, " {}".format])(
            rng.choice(pool)
        )

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 9))) for _ in range(150)
    ]
    rows = list(enumerate([f"{pool[0]}\nshort\n" * 40_000, *texts, *EDGE_CASE_TEXTS]))
    rows += [rows[5], rows[5], (None, texts[7]), (9, texts[10])]
    deduped_df = drop_repeated_lines(with_conflicting_columns(documents(spark, rows)))
    result_df = deduped_df.filter("key = 'mine' AND line = 'mine'")
    actual = collect_sorted_rows(result_df, "doc_id", "text", "n_lines", "n_dropped")
    assert Counter(actual) == Counter(brute_force_dedup(rows))


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    lines_df = (
        spark.range(50_000)
        .union(spark.range(1000))
        .withColumn("hash", F.xxhash64("id"))
    )
    candidate_counts = Counter(
        row.id for row in find_candidate_duplicates(lines_df).collect()
    )
    assert all(candidate_counts[duplicate_id] == 2 for duplicate_id in range(1000))
    assert len(candidate_counts) - 1000 < 500


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
