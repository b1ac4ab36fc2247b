"""State tracking that lets incremental jobs process each line exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import month_end
from tillsight.plans.joins import broadcast_if_small
from tillsight.plans.scratch import materialize
from tillsight.sources.published import PublishedTables, collect_partition_values

APPLIED_LINES = "applied_lines"
LINE_KEY_COLUMNS = ["loaded_at", "fingerprint"]
N_BUCKETS = 16


def unapplied_lines(lines: DataFrame, tables: PublishedTables) -> DataFrame:
    """Return the lines not yet recorded by `record_applied`, regardless of arrival order.

    The input may be the full table, a replayed subset or only new lines. A line is identified by
    all its values, so rewriting the table's files has no effect. If a line occurs more often than
    it was applied, the extra copies are returned; to load exact duplicates of applied lines on
    their own, add a column that identifies the delivery. New or unchanged load months are resolved
    from the stored row counts and checksums, and only changed months are compared row by row.
    """
    applied_totals = tables.notes.get("loads", {})
    if not applied_totals:
        return lines
    is_known_month = _load_month().isin(*applied_totals)
    input_totals = _load_totals(select_line_keys(lines.filter(is_known_month)))
    changed_months = [
        month
        for month, totals in input_totals.items()
        if totals != applied_totals[month]
    ]
    if not changed_months:
        return lines.filter(~is_known_month)

    input_counts = (
        lines.filter(_load_month().isin(changed_months)).groupBy(*lines.columns).count()
    )
    input_counts = materialize(
        input_counts.withColumn("fingerprint", _fingerprint(lines))
    )
    input_keys = broadcast_if_small(input_counts.select(LINE_KEY_COLUMNS))
    applied = tables.read(APPLIED_LINES, changed_months).join(
        input_keys, LINE_KEY_COLUMNS, "left_semi"
    )
    applied = applied.groupBy(LINE_KEY_COLUMNS).agg(F.count("*").alias("n_applied"))
    n_unapplied = F.col("count") - F.coalesce("n_applied", F.lit(0))
    unapplied = input_counts.join(applied, LINE_KEY_COLUMNS, "left").filter(
        n_unapplied > 0
    )
    unapplied = unapplied.withColumn(
        "count", F.explode(F.sequence(F.lit(1), n_unapplied))
    )
    return lines.filter(~is_known_month).union(
        materialize(unapplied.select(*lines.columns))
    )


def select_line_keys(lines: DataFrame) -> DataFrame:
    """Select the load time, fingerprint and load month used to track each line."""
    fingerprint = _fingerprint(lines).alias("fingerprint")
    return lines.select("loaded_at", fingerprint, _load_month().alias("load_month"))


def record_applied(marks: DataFrame, tables: PublishedTables) -> None:
    """Stage keys from `select_line_keys`, to be committed atomically with their lines' results."""
    applied_totals = tables.notes.setdefault("loads", {})
    written_keys = tables.append(APPLIED_LINES, marks, "load_month")
    for month, totals in _load_totals(written_keys).items():
        applied_totals[month] = [
            sum(pair) for pair in zip(totals, applied_totals.get(month, (0, 0)))
        ]


def hash_bucket(*keys: str) -> Column:
    """Return a key's hash bucket in a stored set, so small increments can prune partitions."""
    return F.pmod(F.xxhash64(*keys), F.lit(N_BUCKETS)).alias("bucket")


def add_to_set(
    tables: PublishedTables, name: str, members: DataFrame, bucket_by: Sequence[str]
) -> DataFrame:
    """Stage and return the `members` not yet in a stored set. The input must be distinct."""
    keys = members.columns
    members = members.select("*", hash_bucket(*bucket_by))
    if name in tables:
        members = materialize(members)
        stored = tables.read(name, collect_partition_values(members, "bucket"))
        # Semi-join first to avoid shuffling the stored set when the increment is small.
        existing = stored.join(broadcast_if_small(members), keys, "left_semi")
        members = members.join(existing, keys, "left_anti")
    return tables.append(name, members.hint("rebalance", "bucket"), "bucket").drop(
        "bucket"
    )


def _fingerprint(lines: DataFrame) -> Column:
    """Hash all columns along with their null flags, because `xxhash64` skips nulls."""
    columns = sorted(lines.columns)
    return F.xxhash64(*columns, *map(F.isnull, columns))


def _load_month() -> Column:
    return month_end("loaded_at").cast("string")


def _load_totals(marks: DataFrame) -> dict[str, list[int]]:
    checksum = F.sum(F.col("fingerprint").cast("decimal(20,0)"))
    totals = marks.groupBy("load_month").agg(F.count("*"), checksum)
    return {
        month: [n_lines, int(checksum)] for month, n_lines, checksum in totals.collect()
    }
