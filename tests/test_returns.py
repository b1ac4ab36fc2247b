"""Cancellation matching shuffles only the lines that could match a cancellation."""

import pytest
from pyspark.sql import functions as F

from tests.support import samples
from tests.support.comparison import collect_sorted_rows
from tests.support.samples import line
from tillsight.jobs.returns import analyze_returns
from tillsight.plans import joins, screening
from tillsight.plans.ranking import with_preceding_total


@pytest.mark.parametrize("filter_is_full", [False, True])
def test_uncancelled_lines_skip_shuffle_joins_unless_filter_is_saturated(
    spark, output, no_broadcasts, monkeypatch, filter_is_full
):
    if filter_is_full:
        monkeypatch.setattr(screening, "MAX_FILTER_WORDS", 1)
    rows = [
        line(
            invoice_no=f"{prefix}{n}",
            description=f"ITEM {n}",
            quantity=1,
            invoice_ts=day,
        )
        for prefix, n_lines, day in [("", 1000, "2023-01-01"), ("C", 50, "2023-02-01")]
        for n in range(n_lines)
    ]
    original_join = joins.salted_join
    shuffled_counts = []

    def salted_join_spy(facts, *args):
        shuffled_counts.append(facts.count())
        return original_join(facts, *args)

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    tables = analyze_returns(
        samples.make_dataframe(spark, "invoice_lines", rows), output
    )
    assert (
        collect_sorted_rows(tables.read("matched_cancellations"), "returned_quantity")
        == [(1,)] * 50
    )
    assert collect_sorted_rows(tables.read("kept_features")) == [
        ("101", 1, 950, 950 * 2.5)
    ]
    assert (sum(shuffled_counts) > 100) == filter_is_full


def test_preceding_total_accumulates_across_partitions_of_large_group(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [("large" if n % 5 else f"small {n % 3}", n, n % 7 + 1) for n in range(200)]
    df = spark.createDataFrame(rows, "key string, place long, units long")
    actual = with_preceding_total(df, ["key"], ["place"], F.col("units"), "taken")
    expected = [
        (n, sum(units for k, _, units in rows[:n] if k == key)) for key, n, _ in rows
    ]
    assert collect_sorted_rows(actual, "place", "taken") == expected
