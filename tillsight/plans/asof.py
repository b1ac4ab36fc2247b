"""A skew-resistant as-of join for event data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.plans.scratch import materialize_as_parquet


def with_latest_event(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    as_of: Column,
    inclusive: bool = False,
) -> DataFrame:
    """Add the latest `event` before `as_of` that matches each probe row's keys, or null if none.

    `events` must have the join keys and an `event` struct whose first field is its timestamp. Keys
    and timestamps must be non-null. Rows are partitioned by key and day for sorting, and one extra
    row per day carries forward the latest event from earlier days.
    """
    event_ts = F.col("event")[events.schema["event"].dataType.names[0]]
    probe_rows = probes.withColumns({"_time": as_of, "_is_probe": F.lit(True)})
    event_rows = events.select(
        *keys, "event", event_ts.alias("_time"), F.lit(False).alias("_is_probe")
    )
    timeline = probe_rows.unionByName(event_rows, allowMissingColumns=True)
    timeline = materialize_as_parquet(timeline, "timeline").withColumn(
        "_day", F.col("_time").cast("date")
    )

    prior_days = Window.partitionBy(*keys).orderBy("_day")
    prior_days = prior_days.rowsBetween(Window.unboundedPreceding, -1)
    daily_df = timeline.groupBy(*keys, "_day").agg(
        F.max("event").alias("event"), F.bool_or("_is_probe").alias("_is_asked")
    )
    carryover_df = daily_df.withColumn("event", F.max("event").over(prior_days)).filter(
        "_is_asked"
    )
    timeline = timeline.unionByName(
        carryover_df.drop("_is_asked"), allowMissingColumns=True
    )

    # Carryover rows have a null time and sort first. On ties, events precede probes if `inclusive`.
    day_window = Window.partitionBy(*keys, "_day").orderBy(
        "_time", F.col("_is_probe") == inclusive
    )
    matched_df = timeline.withColumn("event", F.max("event").over(day_window))
    return matched_df.filter("_is_probe").select(*probes.columns, "event")
