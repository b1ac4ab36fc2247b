"""Equal-width histograms that assign bins using exact decimal arithmetic."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import AMOUNT_TYPE

BINS = 30


def histograms(
    df: DataFrame, features: Mapping[str, Column], bins: int = BINS
) -> DataFrame:
    """Return `(feature, bin, lo, hi, count)` for the non-null values of each feature.

    Empty bins are included. Bins are half-open, `[lo, hi)`, except the last, which is closed. The
    range of a constant feature is padded by 0.5 on each side. `df` is scanned twice: once for the
    ranges and once for the counts.
    """
    decimals = df.select(
        *(value.cast(AMOUNT_TYPE).alias(name) for name, value in features.items())
    )
    values = decimals.unpivot([], list(features), "feature", "value").filter(
        "value IS NOT NULL"
    )
    margin = F.when(F.min("value") == F.max("value"), Decimal("0.5")).otherwise(0)
    range_per_feature = values.groupBy("feature").agg(
        (F.min("value") - margin).alias("start"),
        (F.max("value") - F.min("value") + 2 * margin).alias("span"),
    )
    bin_index = F.least(F.expr(f"(value - start) * {bins} div span"), F.lit(bins - 1))
    counts = (
        values.join(F.broadcast(range_per_feature), "feature")
        .groupBy("feature", "start", "span", bin_index.alias("bin"))
        .count()
        .groupBy("feature", "start", "span")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
    )

    def bin_edge(index: Column) -> Column:
        return (F.col("start") * bins + F.col("span") * index).cast("double") / bins

    all_bins = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bins - 1)))
    return counts.withColumn("bin", all_bins).select(
        "feature",
        "bin",
        bin_edge(F.col("bin")).alias("lo"),
        bin_edge(F.col("bin") + 1).alias("hi"),
        F.coalesce(F.try_element_at("counts", "bin"), F.lit(0)).alias("count"),
    )
