"""Forecast each product's next-period demand and the stock needed to cover it.

A product's demand *level* is its smoothed share of invoice lines, times the expected total line
count, times its average units per line. Outlier quantities are clipped so that one data entry
error cannot inflate a forecast. The level is calibrated by backtesting against actual sales,
grouping products into `evidence` buckets by sales history and velocity. This yields the forecast
and stock multipliers, and captures that a product sold only once rarely sells again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import full_days_between
from tillsight.operators.cleaning import filter_not_null
from tillsight.operators.rfm import holdout_cutoff
from tillsight.plans.scratch import materialize

PERIOD_DAYS = 28
SERVICE_LEVEL = 0.9
BACKTEST_PERIODS = 6
OUTLIER_QUANTILE = 0.995

# Weight of each period relative to the following period.
DECAY_FACTOR = 0.7
# Exponent that damps last year's seasonal ratio, since one year is weak evidence of seasonality.
SEASONALITY_WEIGHT = 0.5


def stock_plan(
    lines: DataFrame,
    period_days: int = PERIOD_DAYS,
    service_level: float = SERVICE_LEVEL,
) -> DataFrame:
    """Plan stock for the last period from prior history and return it alongside actual sales.

    Each product in the history gets a `forecast` and a `stock_level` intended to cover demand with
    probability `service_level`. `recent_units` is the previous period's sales, a naive baseline.
    """
    cutoff = holdout_cutoff(lines, period_days)
    periods_ago = F.floor(full_days_between(F.col("invoice_ts"), cutoff) / period_days)
    age = F.when(F.col("invoice_ts") > cutoff, -1).otherwise(periods_ago).alias("age")
    history = lines.filter(F.col("invoice_ts") <= cutoff)
    quantity_cap = history.agg(
        F.percentile_approx("quantity", OUTLIER_QUANTILE)
    ).first()[0]
    sales = materialize(
        filter_not_null(lines, "description", "invoice_ts")
        .groupBy("description", age)
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("quantity").alias("units"),
            F.sum(F.least("quantity", F.lit(quantity_cap))).alias("clipped"),
        )
    )
    levels = materialize(_estimate_demand_levels(sales, round(365 / period_days)))
    plan_df = levels.filter("origin = 0").join(
        F.broadcast(_calibrate_multipliers(levels.filter("origin > 0"), service_level)),
        "evidence",
        "left",
    )
    level = F.col("level")
    stddev = F.sqrt(F.col("level") * F.col("line_units"))
    return plan_df.select(
        "description",
        "recent_units",
        "actual_units",
        (level * F.coalesce("typical", F.lit(1.0))).alias("forecast"),
        F.ceil(F.coalesce(level * F.col("ample"), level + 2 * stddev)).alias(
            "stock_level"
        ),
    )


def _estimate_demand_levels(sales: DataFrame, periods_per_year: int) -> DataFrame:
    """Estimate each product's demand level as of the cutoff (`origin` 0) and prior period ends."""
    line_counts = dict(sales.filter("age >= 0").groupBy("age").sum("n_lines").collect())
    ages = range(max(line_counts, default=0) + 1)
    origins = [
        age
        for age in ages[: BACKTEST_PERIODS + 1]
        if age == 0 or age - 1 in line_counts
    ]

    # Backtest origins use the actual total volume, so they calibrate only the product shares.
    volume = [
        _forecast_line_count(line_counts, periods_per_year),
        *(line_counts.get(age, 0) for age in ages),
    ]
    cum_weights = [0.0]
    for age in ages:
        cum_weights.append(
            cum_weights[-1] + line_counts.get(age, 0) * DECAY_FACTOR**age
        )
    volume, cum_weights = (
        F.lit([float(x) for x in series]) for series in (volume, cum_weights)
    )

    is_known = F.col("age") >= F.col("origin")
    totals = (
        sales.withColumn("origin", F.explode(F.lit(origins)))
        .groupBy("description", "origin")
        .agg(
            F.sum(
                F.when(is_known, F.col("n_lines") * F.pow(DECAY_FACTOR, "age"))
            ).alias("weight"),
            F.sum(F.when(is_known, F.col("n_lines"))).alias("n_lines"),
            F.sum(F.when(is_known, F.col("clipped"))).alias("clipped"),
            F.count_if(is_known).alias("n_periods"),
            F.max("age").cast("int").alias("first_age"),
            F.expr("sum(if(age = origin, units, 0)) AS recent_units"),
            F.expr("sum(if(age = origin - 1, units, 0)) AS actual_units"),
        )
        .filter("n_periods > 0")
    )
    origin = F.col("origin")
    share = F.try_divide(
        "weight", cum_weights[F.col("first_age") + 1] - cum_weights[origin]
    )
    expected_lines = F.coalesce(share, F.lit(0.0)) * volume[origin]
    units_per_line = F.col("clipped") / F.col("n_lines")
    velocity_bucket = F.least(F.floor(F.log2(1 + 2 * expected_lines)), F.lit(6))
    bucket = F.struct(F.least("n_periods", F.lit(3)), velocity_bucket)
    return totals.withColumns(
        {
            "level": expected_lines * units_per_line,
            "line_units": units_per_line,
            "evidence": bucket,
        }
    )


def _forecast_line_count(line_counts: dict[int, int], periods_per_year: int) -> float:
    """Scale the latest period's line count by last year's damped seasonal ratio, if available."""
    latest_count = line_counts[min(line_counts)] if line_counts else 0
    has_last_year = {
        0,
        periods_per_year - 1,
        periods_per_year,
        periods_per_year + 1,
    } <= set(line_counts)
    seasonal_ratio = (
        line_counts[periods_per_year - 1] / line_counts[periods_per_year]
        if has_last_year
        else 1
    )
    return latest_count * seasonal_ratio**SEASONALITY_WEIGHT


def _calibrate_multipliers(backtest_df: DataFrame, service_level: float) -> DataFrame:
    """Return median and `service_level` quantiles of actual units / level per evidence bucket."""
    ratio = F.try_divide("actual_units", "level")
    return backtest_df.groupBy("evidence").agg(
        F.percentile_approx(ratio, 0.5).alias("typical"),
        F.percentile_approx(ratio, service_level).alias("ample"),
    )
