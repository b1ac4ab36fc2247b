"""Price elasticity of demand per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.cleaning import filter_not_null
from tillsight.plans.ranking import order_statistics
from tillsight.plans.scratch import materialize

MIN_WEEKS = 3
PRODUCT_WEEK_KEYS = ["description", "week"]


def price_elasticity(lines: DataFrame) -> DataFrame:
    """Regress weekly log demand on log price per product, returning the slope and R-squared.

    Weekly price is the exact median, which is robust to data entry errors. Demand is the product's
    share of all units sold that week, which controls for store-wide seasonality. Estimates are null
    with fewer than three weeks or a single price, and 0 when demand is constant.
    """
    x, y = F.log("price"), F.log("demand")

    def guard_estimate(value: Column) -> Column:
        has_slope = (F.count("*") >= MIN_WEEKS) & (F.min("price") < F.max("price"))
        return F.when(
            has_slope, F.when(F.min("demand") < F.max("demand"), value).otherwise(0.0)
        )

    return (
        _weekly_price_demand(lines)
        .groupBy("description")
        .agg(
            F.count("*").alias("n_weeks"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            guard_estimate(F.regr_slope(y, x)).alias("elasticity"),
            guard_estimate(F.regr_r2(y, x)).alias("r_squared"),
        )
    )


def _weekly_price_demand(lines: DataFrame) -> DataFrame:
    week = F.trunc(F.col("invoice_ts").cast("date"), "week").alias("week")
    sales_by_price = materialize(
        filter_not_null(lines, "description", "invoice_ts")
        .groupBy("description", week, F.col("unit_price").alias("value"))
        .agg(F.count("*").alias("count"), F.sum("quantity").alias("units"))
    )
    median_ranks = {"lower": F.expr("(n - 1) div 2"), "upper": F.expr("n div 2")}
    medians = order_statistics(sales_by_price, PRODUCT_WEEK_KEYS, median_ranks)
    units = sales_by_price.groupBy(PRODUCT_WEEK_KEYS).agg(F.sum("units").alias("units"))
    weekly_totals = sales_by_price.groupBy("week").agg(
        F.sum("units").alias("all_units")
    )
    product_weeks = medians.join(units, PRODUCT_WEEK_KEYS).join(
        F.broadcast(weekly_totals), "week"
    )
    return product_weeks.selectExpr(
        "description",
        "double(lower + upper) / 2 AS price",
        "units / all_units AS demand",
    )
