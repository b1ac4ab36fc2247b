"""Duplicate line detection is exact and keeps the number of groups per task bounded."""

import pytest
from pyspark.sql import functions as F

from tests.support import samples
from tests.support.comparison import collect_sorted_rows
from tests.support.samples import line
from tillsight.operators import quality
from tillsight.plans import grouping

TASK_ROWS = 200


@pytest.fixture
def raw(spark):
    rows = [line(invoice_no=str(n)) for n in [*range(4000), *range(500)]]
    rows += [line(invoice_no="C1")] * 1000
    # Spark's hash skips nulls, so these two distinct lines produce a hash collision.
    rows += [
        line(invoice_no=None, stock_code="X"),
        line(invoice_no="X", stock_code=None),
    ]
    return samples.make_dataframe(spark, "invoice_lines", rows).coalesce(1)


@pytest.fixture
def groups_per_task(raw, monkeypatch):
    """Record the maximum number of groups per task for each groupBy called with column names."""
    monkeypatch.setattr(grouping, "TASK_ROWS", TASK_ROWS)
    group_by, max_group_counts = type(raw).groupBy, []

    def group_by_spy(df, *keys):
        if keys and all(isinstance(key, str) for key in keys):
            groups = df.select(*keys, F.spark_partition_id().alias("task")).distinct()
            max_group_counts.append(
                max(n for _, n in group_by(groups, "task").count().collect())
            )
        return group_by(df, *keys)

    monkeypatch.setattr(type(raw), "groupBy", group_by_spy)
    return max_group_counts


def test_lists_duplicates_with_bounded_groups_per_task(raw, groups_per_task):
    duplicates = collect_sorted_rows(
        quality.duplicate_lines(raw), "invoice_no", "n_copies"
    )
    assert duplicates == sorted([("C1", 1000), *((str(n), 2) for n in range(500))])
    assert max(groups_per_task) <= TASK_ROWS


def test_counts_duplicates_with_bounded_groups_per_task(raw, groups_per_task):
    counts = {
        name: n_rows
        for name, n_rows in collect_sorted_rows(quality.quality_report(raw))
        if n_rows
    }
    assert counts == {
        "all_rows": 5502,
        "any_missing": 2,
        "cancelled": 1000,
        "duplicate": 1499,
    }
    assert max(groups_per_task) <= TASK_ROWS
