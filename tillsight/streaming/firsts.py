"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillsight.kernels.batches import distinct_rows


def deduplicate_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each combination of `keys`, however late a duplicate arrives.

    On a stream, Spark shuffles every row to the task that holds the state for its key. Exact
    duplicates are also dropped before the shuffle, so that a burst of them does not cause skew.
    """
    return df.mapInArrow(distinct_rows, df.schema).dropDuplicates(list(keys))
