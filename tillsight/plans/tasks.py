"""Distribute work across tasks and merge partial results without a single-task bottleneck."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FAN_IN = 256


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, or the default parallelism if higher."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def keyed_schema(df: DataFrame, keys: Sequence[str], columns: str) -> StructType:
    """Build a schema from the `keys` fields of `df`, followed by the DDL-formatted `columns`."""
    return StructType([*(df.schema[key] for key in keys), *StructType.fromDDL(columns)])


def group_within_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort each partition by `keys` so that a task can process one key at a time."""
    return df.sortWithinPartitions(*keys) if keys else df


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of a row fan-out, where size-based coalescing would leave too few tasks."""
    return df.repartition(num_shuffle_partitions(df.sparkSession), *keys)


def repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group small, compute-heavy data across all cores. Spark would size tasks by bytes alone."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, *keys).groupBy(*keys)


def tree_aggregate(
    partials: DataFrame, keys: Sequence[str], merge: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Merge per-task partial results level by level until at most `FAN_IN` remain per key.

    `merge` must combine a key's partial results into one with the same schema and a bounded size.
    """
    n_partials = num_shuffle_partitions(partials.sparkSession)
    while n_partials > FAN_IN:
        n_partials = math.ceil(n_partials / FAN_IN)
        salted = partials.withColumn("_slot", F.spark_partition_id() % n_partials)
        partials = salted.groupBy(*keys, "_slot").applyInArrow(merge, partials.schema)
    return partials
