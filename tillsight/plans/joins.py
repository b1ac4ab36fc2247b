"""Skew-resistant joins for data with hot keys."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillsight.plans.names import quote_identifier, unique_column_name
from tillsight.plans.scratch import materialize
from tillsight.plans.tasks import num_shuffle_partitions, repartition_by_keys

BROADCAST_BYTES = 64 * 2**20
FIELD_BYTES = 24
TILE_ROWS = 1024
# Key frequencies in a stream are unknown up front, so every key gets this many salt buckets.
STREAM_FANOUT = 8

Join = Callable[[DataFrame, DataFrame, str, str], DataFrame]


def measure_size_bytes(table: DataFrame) -> int:
    """Estimate a table's in-memory size by scanning its rows. Map columns are not supported."""
    row_size_sql = " + ".join(
        _byte_size_sql(quote_identifier(field.name), field.dataType)
        for field in table.schema
    )
    return table.selectExpr(f"sum({row_size_sql})").first()[0] or 0


def lookup_join(
    facts: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `facts` to a lookup `table` with few rows per key, handling skewed join keys.

    The table is measured and broadcast if it is small; otherwise the hot keys are salted. Either
    side may be read twice, so pass DataFrames that are cheap to scan or materialized. `how` is
    `inner`, `left`, `left_semi` or `left_anti`.
    """
    return choose_join_strategy(table)(facts, table, key, how)


def choose_join_strategy(table: DataFrame) -> Join:
    """Choose a broadcast or salted join for `table`, reusable for any table that is no larger."""
    return (
        _broadcast_join if measure_size_bytes(table) <= BROADCAST_BYTES else salted_join
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if `table` fits in `BROADCAST_BYTES`. Use for joins without hot keys."""
    return F.broadcast(table) if measure_size_bytes(table) <= BROADCAST_BYTES else table


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `updates_df` plus the `target_df` rows with no match on the non-null `keys`."""
    updated_keys = broadcast_if_small(updates_df.select(*keys))
    return updates_df.unionByName(target_df.join(updated_keys, list(keys), "left_anti"))


def salted_join(
    facts: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting each key in proportion to its frequency in `facts`.

    The salt is a hash of the row's values and partition ID. This spreads out duplicate rows and,
    unlike a random salt, is deterministic across task retries.
    """
    fanout = _fanout(facts, key)
    hashable_cols = [
        quote_identifier(name)
        for name, dtype in facts.dtypes
        if not re.search("map<|variant", dtype)
    ]
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), fanout)
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), fanout - 1))
    salt_col = unique_column_name(facts, "_salt")
    replicated = table.withColumn(salt_col, all_salts).hint("merge")
    return (
        facts.withColumn(salt_col, row_salt)
        .join(replicated, [key, salt_col], how)
        .drop(salt_col)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides. Each side is read twice.

    A hot key's matches are split into tiles of about `rows` by `rows` and distributed across tasks.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    tile_counts = tagged_keys.groupBy(key).agg(
        F.expr(f"ceil(count_if(is_left) / {rows}) AS _down"),
        F.expr(f"ceil(count_if(NOT is_left) / {rows}) AS _across"),
    )
    hot_keys = materialize(tile_counts.filter("_down * _across > 1"))
    join_keys = [key]
    if not hot_keys.isEmpty():
        left = _replicate_across_tiles(
            left, hot_keys, key, own="_down", other="_across"
        )
        right = _replicate_across_tiles(
            right, hot_keys, key, own="_across", other="_down"
        )
        join_keys += ["_down", "_across"]
    left = repartition_by_keys(left, *join_keys)
    right = repartition_by_keys(right, *join_keys)
    return left.join(right.hint("merge"), join_keys).drop("_down", "_across")


def _byte_size_sql(expr: str, kind: DataType) -> str:
    """Build a SQL expression estimating the byte size of `expr`, whose data type is `kind`."""
    if isinstance(kind, StructType):
        return " + ".join(
            _byte_size_sql(f"{expr}.{quote_identifier(f.name)}", f.dataType)
            for f in kind
        )
    payload_sql = "0"
    if isinstance(kind, (StringType, BinaryType)):
        payload_sql = f"octet_length({expr})"
    elif isinstance(kind, ArrayType):
        payload_sql = f"aggregate({expr}, 0L, (n, item) -> n + {_byte_size_sql('item', kind.elementType)})"
    return f"{FIELD_BYTES}L + nvl({payload_sql}, 0)"


def _broadcast_join(
    facts: DataFrame, table: DataFrame, key: str, how: str
) -> DataFrame:
    return facts.join(F.broadcast(table), key, how)


def _fanout(facts: DataFrame, key: str) -> Column:
    """Return the number of salt buckets for each key.

    Hot keys exceed the average partition size, so there are always fewer of them than partitions.
    """
    if facts.isStreaming:
        return F.lit(STREAM_FANOUT)
    key_hash = F.xxhash64(key)
    counts = facts.groupBy(key_hash.alias("key_hash")).count()
    rows_per_task = counts.agg(
        F.sum("count") / num_shuffle_partitions(facts.sparkSession)
    ).scalar()
    fanouts = counts.select(
        "key_hash", F.ceil(F.col("count") / rows_per_task).alias("tasks")
    )
    hot_keys = fanouts.filter(F.col("tasks") > 1)
    fanout_map = hot_keys.agg(
        F.map_from_entries(F.collect_list(F.struct("key_hash", "tasks")))
    ).scalar()
    return F.coalesce(F.try_element_at(fanout_map, key_hash), F.lit(1))


def _replicate_across_tiles(
    df: DataFrame, tile_counts: DataFrame, key: str, own: str, other: str
) -> DataFrame:
    """Hash each row to a tile index on the `own` axis and replicate it along the `other` axis."""
    joined = lookup_join(df, tile_counts, key, "left").fillna(1, [own, other])
    bucketed = joined.withColumn(own, F.pmod(F.xxhash64(*df.columns), F.col(own)))
    return bucketed.withColumn(other, F.expr(f"explode(sequence(0L, {other} - 1))"))
