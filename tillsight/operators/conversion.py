"""Conversion rates of recommended products within an attribution window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import days_before, timestamp_literal
from tillsight.operators.catalog import Catalog
from tillsight.operators.cleaning import normalized_customer_id, has_valid_customer_id
from tillsight.operators.similarity import cosine_lists_by_item_id
from tillsight.plans.asof import with_latest_event
from tillsight.plans.scratch import materialize

WINDOW_DAYS = 7


def conversion_rates(
    requests: DataFrame,
    visitors: DataFrame,
    lines: DataFrame,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Count total, identified and converted impressions per recommendation, with conversion rate.

    To avoid data leakage, recommendations are built only from lines loaded before the first
    request. An impression converts if its customer buys the recommended product after the request
    and within `window_days`. `visitors` maps `request_id` to `customer_id`.
    """
    first_request_ts = timestamp_literal(
        requests.selectExpr("string(min(requested_at))").first()[0]
    )
    training_lines = lines.filter(F.col("loaded_at") < first_request_ts)
    catalog = Catalog.most_popular(training_lines)
    recommendations = materialize(
        cosine_lists_by_item_id(catalog.baskets(training_lines), catalog)
    ).drop("similarity")

    item_requests = requests.filter(F.col("item") != "").withColumnRenamed(
        "item", "description"
    )
    catalog_requests = catalog.select(item_requests).drop("description").distinct()
    identified_visitors = visitors.filter(has_valid_customer_id()).withColumn(
        "customer_id", normalized_customer_id()
    )
    views = catalog_requests.join(identified_visitors, "request_id", "left")
    views = materialize(views.groupBy("item", "customer_id", "requested_at").count())
    is_identified = F.isnotnull("customer_id")

    purchases = catalog.select(
        lines.filter(F.col("invoice_ts") > first_request_ts)
    ).select(
        "customer_id",
        F.col("item").alias("neighbor"),
        F.struct("invoice_ts").alias("event"),
    )
    window_end = days_before(F.col("requested_at"), -window_days)
    impressions = views.filter(is_identified).join(F.broadcast(recommendations), "item")
    outcomes = with_latest_event(
        impressions,
        purchases.distinct(),
        ["customer_id", "neighbor"],
        window_end,
        inclusive=True,
    )
    conversions = outcomes.filter("event.invoice_ts > requested_at").groupBy(
        "item", "rank"
    )
    conversions = conversions.agg(F.sum("count").alias("n_converted"))

    view_counts = views.groupBy("item").agg(
        F.sum("count").alias("n_shown"),
        F.sum(F.when(is_identified, F.col("count"))).alias("n_identified"),
    )
    metrics = (
        recommendations.join(view_counts, "item")
        .join(conversions, ["item", "rank"], "left")
        .fillna(0)
    )
    rates = metrics.withColumn(
        "conversion_rate", F.try_divide("n_converted", "n_identified")
    )
    return catalog.describe(rates, "item", "neighbor")
