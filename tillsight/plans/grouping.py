"""Aggregation on high-cardinality keys, where map-side aggregation would buffer every row."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.plans.scratch import materialize_as_parquet
from tillsight.plans.screening import split_by_bloom_filter
from tillsight.plans.tasks import num_shuffle_partitions

TASK_ROWS = 500_000
# Rows sampled per `TASK_ROWS` input rows. A key is hot if its sample count reaches 10% of this.
PILOT_ROWS = 200


def find_duplicate_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicated `keys` with their row count (`n_copies`) and the given `aggregates`.

    The first pass shuffles only key hashes. Candidate duplicates are then grouped by the actual
    keys, so hash collisions do not affect the result. Nulls compare equal.
    """
    key_hash = F.xxhash64(*keys)
    n_copies = F.count("*").alias("n_copies")
    hash_counts = _aggregate(df.select(key_hash.alias("digest")), ["digest"], n_copies)
    duplicate_hashes = materialize_as_parquet(
        hash_counts.filter("n_copies > 1").select("digest"), "repeated-digests"
    )
    candidates, _ = split_by_bloom_filter(df, key_hash, duplicate_hashes)
    groups = _aggregate(
        materialize_as_parquet(candidates, "suspects"), keys, n_copies, *aggregates
    )
    return groups.filter("n_copies > 1")


def _aggregate(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate with enough partitions to limit each task to roughly `TASK_ROWS` groups.

    Only hot keys are pre-aggregated before the shuffle. They are detected by sampling, which
    affects the execution plan but not the result.
    """
    n_tasks = math.ceil(df.count() / TASK_ROWS)
    if n_tasks <= 1:
        return df.groupBy(*keys).agg(*aggregates)
    key_hash = F.xxhash64(*keys)
    sample_df = df.sample(PILOT_ROWS / TASK_ROWS, seed=0).groupBy(key_hash).count()
    hot_hashes = [
        row[0] for row in sample_df.filter(F.col("count") >= PILOT_ROWS / 10).collect()
    ]
    is_hot = key_hash.isin(hot_hashes) if hot_hashes else F.lit(False)
    n_partitions = max(n_tasks, num_shuffle_partitions(df.sparkSession))
    cold_df = df.filter(~is_hot).repartition(n_partitions, *keys)
    hot_agg, cold_agg = (
        subset.groupBy(*keys).agg(*aggregates)
        for subset in (df.filter(is_hot), cold_df)
    )
    return hot_agg.union(cold_agg)
