"""Test that source mixing meets targets, interleaves sources and is independent of partitioning."""

from collections import Counter

import pytest

from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support.comparison import collect_sorted_rows
from tillsight.llm.mixing import plan_mix


@pytest.fixture(scope="module")
def corpus(spark):
    counts = {"B": 10, "a": 300, "é": 100, None: 190}
    sources = [source for source, n in counts.items() for _ in range(n)]
    rows = [(n, prose(n, 10), "en", source) for n, source in enumerate(sources)]
    return documents(spark, [*rows, (900, None, None, "a"), (None, " ", None, "a")])


def test_excess_budget_of_capped_source_is_redistributed_by_weight(corpus):
    report_df = plan_mix(corpus, [5, 2, 1]).report()
    rows = report_df.collect()
    # B is capped at 3 x 100 words. The remaining 5,700 are split 2:1:5 across a, é and null.
    targets = {"B": 300, "a": 1425, "é": 712.5, None: 3562.5}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source and row.size]
        assert abs(sum(row.taken for row in source_rows) - target) <= 10
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    assert (len(rows), sum(row.taken for row in rows)) == (602, 6000)
    assert all(row.taken <= 3 * row.size for row in rows)
    assert collect_sorted_rows(
        plan_mix(corpus.repartition(3), [5, 2, 1]).report()
    ) == collect_sorted_rows(report_df)


def test_mix_prefixes_preserve_source_proportions(corpus, no_broadcasts):
    df = with_conflicting_columns(corpus)
    mixed_df = plan_mix(df, {"a": 3, None: 1}, budget=2000).mixed_documents()
    assert mixed_df.columns == [*df.columns, "mix_position"]
    rows = mixed_df.orderBy("mix_position").collect()
    assert [row.mix_position for row in rows] == list(range(0, 2000, 10))
    for length in (8, 40, 200):
        source_counts = Counter(row.source for row in rows[:length])
        assert source_counts == {"a": 3 * length / 4, None: length / 4}


def test_includes_duplicate_rows_and_very_long_text(spark):
    rows = [(1, "x y", None, "s")] * 3 + [
        (1, "other", None, "s"),
        (2, "w " * 200_000, None, "s"),
    ]
    mix = plan_mix(documents(spark, rows), [1])
    assert collect_sorted_rows(mix.report(), "doc_id", "taken") == [
        (1, 1),
        *[(1, 2)] * 3,
        (2, 200_000),
    ]
    assert mix.mixed_documents().count() == 5


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = plan_mix(documents(spark, rows), [5, 2, 1])
    assert collect_sorted_rows(mix.report(), "size", "target", "taken") == [
        (0, 0.0, 0)
    ] * len(rows)
    assert mix.mixed_documents().isEmpty()
