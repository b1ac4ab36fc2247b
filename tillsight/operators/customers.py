"""Customer reports: feature distributions, RFM scores, outlier capping, retention and net spend."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import calendar_months_between
from tillsight.functions.money import cast_to_double, line_amount
from tillsight.operators.cleaning import (
    normalized_customer_id,
    has_valid_customer_id,
    is_cancellation,
    is_positive,
)
from tillsight.operators.histogram import BINS, histograms
from tillsight.operators.rfm import FEATURES, unpivot_features
from tillsight.operators.sales import monthly_spend
from tillsight.plans.ranking import order_statistics, top_ranked, with_row_index
from tillsight.plans.scratch import materialize
from tillsight.plans.series import fill_missing_months

# Exclusive upper bounds for histograms. Outliers would otherwise push all other values into one bin.
HISTOGRAM_LIMITS = {"frequency": 100, "monetary": 10_000}


def preview_customers(features: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` customers in lexicographic order of `customer_id`."""
    return top_ranked(features, ["customer_id"], n)


def feature_histograms(
    features: DataFrame,
    bins: int = BINS,
    limits: Mapping[str, float] = HISTOGRAM_LIMITS,
) -> DataFrame:
    """Compute a histogram of each feature, excluding values at or above its limit."""
    values = {name: F.col(name) for name in FEATURES}
    values |= {
        name: F.when(F.col(name) < limit, F.col(name)) for name, limit in limits.items()
    }
    return histograms(features, values, bins).withColumnRenamed("count", "n_customers")


def spend_deciles(features: DataFrame) -> DataFrame:
    """Aggregate revenue by customer spend decile, with the highest spenders in decile 1."""
    spend = features.select("customer_id", "monetary")
    ranked = with_row_index(spend, [F.desc("monetary"), "customer_id"])
    deciles = (
        ranked.withColumn("n", spend.agg(F.count("*")).scalar())
        .groupBy(F.expr("1 + 10 * position div n").alias("decile"))
        .agg(
            F.count("*").alias("n_customers"),
            F.min("monetary").alias("min_monetary"),
            F.max("monetary").alias("max_monetary"),
            F.sum("monetary").alias("revenue"),
        )
    )
    total = F.sum("revenue").over(Window.partitionBy()).cast("double")
    running_total = F.sum("revenue").over(Window.orderBy("decile"))
    shares = deciles.withColumns(
        {
            "revenue_share": F.col("revenue") / total,
            "cumulative_share": running_total / total,
        }
    )
    return cast_to_double(shares, "min_monetary", "max_monetary", "revenue")


def quintile_scores(customers: DataFrame) -> DataFrame:
    """Assign RFM quintile scores from 1 to 5 to customers with a known purchase date.

    Scores reflect the share of customers with a strictly worse value. A customer outranks at least
    `w` others if and only if their value is better than the `w`-th worst, so four thresholds per
    feature determine all scores without joining ranks back.
    """
    higher_is_better = customers.withColumn("recency", -F.col("recency"))
    quintile_positions = {
        f"fifth_{i}": F.expr(f"({i} * n + 4) div 5 - 1") for i in range(1, 5)
    }
    threshold_rows = order_statistics(
        unpivot_features(higher_is_better), ["feature"], quintile_positions
    ).collect()
    thresholds = {
        row.feature: [row[name] for name in quintile_positions]
        for row in threshold_rows
    }

    def score_feature(feature: str) -> Column:
        exceeded = (
            (F.col(feature) > value).cast("long")
            for value in thresholds.get(feature, [])
        )
        return sum(exceeded, F.lit(1).cast("long")).alias(f"{feature[0]}_score")

    scored = higher_is_better.select("customer_id", *map(score_feature, FEATURES))
    return scored.withColumn(
        "rfm_code", F.concat_ws("", "r_score", "f_score", "m_score")
    )


def cap_outliers(customers: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Cap each feature at its exact, linearly interpolated quantile.

    Expects customers with a known purchase date.
    """
    index = (F.col("n") - 1) * quantile
    positions = {"below": F.floor(index), "above": F.ceil(index)}
    bounds = order_statistics(unpivot_features(customers), ["feature"], positions)
    interpolated = F.col("below") + (F.col("above") - F.col("below")) * (
        index - F.floor(index)
    )
    limits = dict(bounds.select("feature", interpolated).collect())
    return customers.withColumns(
        {
            name: F.least(F.col(name).cast("double"), F.lit(limits.get(name)))
            for name in FEATURES
        }
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    month = F.col("month_end")
    first_month = F.min(month).over(Window.partitionBy("customer_id"))
    cohorts = materialize(
        monthly_spend(lines)
        .withColumn("cohort_month_end", first_month)
        .groupBy("cohort_month_end", month)
        .agg(
            F.count("*").alias("n_buyers"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )
    last_month = cohorts.agg(F.max(month)).scalar()
    filled = fill_missing_months(
        cohorts, ["cohort_month_end"], ["n_buyers", "revenue"], until=last_month
    )
    cohort_size = F.max("n_buyers").over(Window.partitionBy("cohort_month_end"))
    return filled.select(
        "cohort_month_end",
        calendar_months_between(F.col("cohort_month_end"), month)
        .cast("long")
        .alias("months_later"),
        "n_buyers",
        (F.col("n_buyers") / cohort_size).alias("retention"),
        "revenue",
    )


def net_spend(raw: DataFrame) -> DataFrame:
    """Compute each customer's spend net of cancellations, which `monetary` ignores."""
    is_cancelled = is_cancellation()
    has_valid_quantity = is_positive("quantity") | (
        is_cancelled & (F.col("quantity") < 0)
    )
    valid_lines = raw.filter(
        has_valid_quantity & is_positive("unit_price") & has_valid_customer_id()
    )
    amount = F.abs(line_amount())
    gross_spend = F.sum(F.when(~is_cancelled, amount).otherwise(0))
    cancelled_value = F.sum(F.when(is_cancelled, amount).otherwise(0))
    totals = valid_lines.groupBy(normalized_customer_id().alias("customer_id")).agg(
        gross_spend.alias("monetary"),
        cancelled_value.alias("cancelled_value"),
        (gross_spend - cancelled_value).alias("net_spend"),
        F.count_distinct(F.when(is_cancelled, F.col("invoice_no"))).alias(
            "n_cancellations"
        ),
    )
    return cast_to_double(totals, "monetary", "cancelled_value", "net_spend")
