"""Exact ranks and quantiles that never sort an unbounded group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.plans.scratch import materialize, materialize_as_parquet

Order = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits.
ROW_IN_PARTITION_MASK = 2**33 - 1


def top_ranked(df: DataFrame, order: Order, n: int, name: str = "rank") -> DataFrame:
    """Return the top `n` rows with their rank. Each task emits only its local top `n`."""
    rank = F.row_number().over(Window.orderBy(*order)).cast("long")
    return df.orderBy(*order).limit(n).select(rank.alias(name), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the top `n` rows of each group with their `rank`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), Spark limits every group
    to `n` rows before the shuffle, so skewed groups do not inflate the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked = df.withColumn("rank", rank).filter(F.col("rank") <= n)
    return ranked.withColumn("rank", F.col("rank").cast("long"))


def with_row_index(df: DataFrame, order: Order, name: str = "position") -> DataFrame:
    """Add a global zero-based row index by sorting range partitions and adding their offsets."""
    local_index = F.monotonically_increasing_id().bitwiseAND(ROW_IN_PARTITION_MASK)
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"_range": F.spark_partition_id(), name: local_index})
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    partition_offsets = (
        partitioned.groupBy("_range").count().select("_range", offset.alias("_offset"))
    )
    indexed = partitioned.join(F.broadcast(partition_offsets), "_range")
    return indexed.select(*df.columns, (F.col(name) + F.col("_offset")).alias(name))


def with_running_totals(df: DataFrame, order: Order, **values: Column) -> DataFrame:
    """Add a running total of each of the `values` in `order`, including the current row.

    Each range partition is summed by its own task. The offsets table has one row per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order).withColumns(
            {"_range": F.spark_partition_id(), **values}
        )
    )
    partition_sums = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in values)
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = [
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
        for name in values
    ]
    partition_offsets = partition_sums.select(
        "_range", F.struct(*offsets).alias("_offset")
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(running_window) + F.col("_offset")[name]
        for name in values
    }
    with_totals = partitioned.join(
        F.broadcast(partition_offsets), "_range"
    ).withColumns(totals)
    return with_totals.drop("_range", "_offset")


def with_preceding_total(
    df: DataFrame, keys: Sequence[str], order: Order, value: Column, name: str
) -> DataFrame:
    """Add a per-group running total of a positive `value`, excluding the current row.

    Large groups are summed across multiple tasks. The keys must not be null.
    """
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize_as_parquet(partitioned, "ranges")
    offsets = _cross_partition_groups(
        partitioned.select(*keys, "_range", value.alias("count")), keys
    ).drop("n")
    local_window = Window.partitionBy(*keys, "_range").orderBy(*order)
    local_total = F.sum(value).over(
        local_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.coalesce(local_total, F.lit(0)) + F.coalesce("_offset", F.lit(0))
    with_offsets = partitioned.join(F.broadcast(offsets), [*keys, "_range"], "left")
    return with_offsets.select(*df.columns, total.alias(name))


def order_statistics(
    df: DataFrame, keys: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    """Return each group's size `n` and the `value` at each of the `positions` in sorted order.

    Positions are zero-based expressions over the column `n`; out-of-range positions yield null.
    Duplicate values are aggregated before sorting, and large groups are sorted across tasks. Keys
    and values must not be null. An optional `count` column is used as a frequency weight.
    """
    count = F.sum("count") if "count" in df.columns else F.count("*")
    value_counts = df.groupBy(*keys, "value").agg(count.alias("count"))
    partitioned = materialize(
        value_counts.repartitionByRange(*keys, "value").withColumn(
            "_range", F.spark_partition_id()
        )
    )
    local_window = Window.partitionBy(*keys, "_range")
    end = F.sum("count").over(local_window.orderBy("value")) + F.coalesce(
        "_offset", F.lit(0)
    )
    spans = partitioned.join(
        F.broadcast(_cross_partition_groups(partitioned, keys)),
        [*keys, "_range"],
        "left",
    )
    spans = spans.withColumns(
        {"_end": end, "n": F.coalesce("n", F.sum("count").over(local_window))}
    )

    def value_at(position: Column) -> Column:
        in_span = (F.col("_end") - F.col("count") <= position) & (
            position < F.col("_end")
        )
        return F.max(F.when(in_span, F.col("value")))

    return spans.groupBy(*keys, "n").agg(
        *(value_at(pos).alias(name) for name, pos in positions.items())
    )


def _cross_partition_groups(partitioned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return sizes and offsets of groups that span partitions (at most two rows per partition)."""
    group_window = Window.partitionBy(*keys)
    sizes = partitioned.groupBy(*keys, "_range").agg(F.sum("count").alias("size"))
    offset = F.sum("size").over(group_window.orderBy("_range")) - F.col("size")
    sizes = sizes.withColumns(
        {"_offset": offset, "n": F.sum("size").over(group_window)}
    )
    return sizes.filter(F.col("size") < F.col("n")).drop("size")
