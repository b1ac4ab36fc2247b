"""Match cancellations to purchases and derive product return rates and net customer features.

A purchase consists of all clean lines with the same customer, product and timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.cleaning import (
    clean_lines,
    normalized_customer_id,
    has_valid_customer_id,
    filter_not_null,
    is_cancellation,
    is_positive,
)
from tillsight.operators.rfm import INVOICE_KEYS, customer_features
from tillsight.plans.asof import with_latest_event
from tillsight.plans.joins import lookup_join
from tillsight.plans.ranking import with_preceding_total
from tillsight.plans.scratch import materialize_as_parquet
from tillsight.plans.screening import split_by_bloom_filter

CANCELLATION_COLUMNS = [
    "invoice_no",
    "customer_id",
    "description",
    "invoice_ts",
    "cancelled_quantity",
]
CUSTOMER_PRODUCT_KEYS = ["customer_id", "description"]


def match_cancellations(raw: DataFrame) -> DataFrame:
    """As-of join each cancellation to the customer's latest prior purchase of the product.

    Purchased units are allocated as returns in timestamp, invoice and quantity order until none
    remain. Returned quantity and value are 0 if the product, timestamp or purchase is missing.
    """
    is_eligible = (
        is_cancellation() & is_positive("unit_price") & (F.col("quantity") != 0)
    )
    normalized_cols = {
        "customer_id": normalized_customer_id(),
        "cancelled_quantity": F.abs("quantity"),
    }
    cancellations = raw.filter(is_eligible & has_valid_customer_id()).withColumns(
        normalized_cols
    )
    # Collapse duplicates into one row with a count, then explode them again after matching.
    cancellations = materialize_as_parquet(
        cancellations.groupBy(CANCELLATION_COLUMNS).count(), "cancellations"
    )
    has_join_keys = F.isnotnull("description") & F.isnotnull("invoice_ts")
    matchable = cancellations.filter(has_join_keys)

    purchases = _find_candidate_purchases(matchable, clean_lines(raw))
    matched = materialize_as_parquet(
        with_latest_event(
            matchable, purchases, CUSTOMER_PRODUCT_KEYS, F.col("invoice_ts")
        ),
        "matches",
    )
    combined = _with_prior_cancelled_units(matched).unionByName(
        cancellations.filter(~has_join_keys), True
    )
    combined = combined.withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    )
    remaining_units = F.expr(
        "coalesce(event.units - taken - repeat * cancelled_quantity, 0)"
    )
    returned_units = F.greatest(
        F.least("cancelled_quantity", remaining_units), F.lit(0)
    )
    returned_value = (
        returned_units * F.col("event.value").cast("double") / F.col("event.units")
    )
    return combined.select(
        *CANCELLATION_COLUMNS,
        F.col("event.invoice_ts").alias("purchase_ts"),
        F.col("event.units").alias("purchase_quantity"),
        returned_units.alias("returned_quantity"),
        F.coalesce(returned_value, F.lit(0.0)).alias("returned_value"),
    )


def return_rates(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute units sold, units returned and the return rate for each product sold."""
    sales = (
        filter_not_null(lines, "description")
        .groupBy("description")
        .agg(F.sum("quantity").alias("units"))
    )
    returns = matches.groupBy("description").agg(
        F.sum("returned_quantity").alias("returned_units")
    )
    products = sales.join(returns, "description", "left").fillna(0)
    return products.withColumn("return_rate", F.col("returned_units") / F.col("units"))


def kept_features(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute RFM features, excluding fully returned purchases and subtracting partial refunds."""
    by_purchase = filter_not_null(matches, "purchase_ts").groupBy(
        _purchase_key(F.col("purchase_ts"))
    )
    returns = by_purchase.agg(
        (F.sum("returned_quantity") == F.max("purchase_quantity")).alias("is_whole"),
        F.sum("returned_value").alias("refund"),
    )
    returns = materialize_as_parquet(returns, "refunds")
    full_returns = returns.filter("is_whole").select("purchase")
    keyed = lines.select(
        *INVOICE_KEYS, "invoice_ts", "line_total", _purchase_key(F.col("invoice_ts"))
    )
    key_hash = F.xxhash64("purchase")
    candidates, unmatched = split_by_bloom_filter(
        keyed, key_hash, full_returns.select(key_hash)
    )
    false_positives = lookup_join(
        materialize_as_parquet(candidates, "suspects"),
        full_returns,
        "purchase",
        "left_anti",
    )
    retained_lines = unmatched.unionByName(false_positives)
    partial_returns = returns.filter("NOT is_whole").groupBy("purchase.customer_id")
    refunds = partial_returns.agg(F.sum("refund").alias("refund"))
    features = customer_features(retained_lines).join(refunds, "customer_id", "left")
    return features.withColumn("monetary", F.expr("monetary - nvl(refund, 0D)")).drop(
        "refund"
    )


def _purchase_key(timestamp: Column) -> Column:
    return F.struct(*CUSTOMER_PRODUCT_KEYS, timestamp.alias("invoice_ts")).alias(
        "purchase"
    )


def _find_candidate_purchases(cancellations: DataFrame, lines: DataFrame) -> DataFrame:
    """Find purchases for cancelled customer-product pairs, plus any Bloom filter false positives."""
    key_hash = F.xxhash64(*CUSTOMER_PRODUCT_KEYS)
    candidates, _ = split_by_bloom_filter(
        filter_not_null(lines, *CUSTOMER_PRODUCT_KEYS, "invoice_ts"),
        key_hash,
        cancellations.select(key_hash),
    )
    by_purchase = candidates.groupBy(*CUSTOMER_PRODUCT_KEYS, "invoice_ts")
    totals = F.sum("quantity").alias("units"), F.sum("line_total").alias("value")
    return by_purchase.agg(F.struct("invoice_ts", *totals).alias("event")).select(
        *CUSTOMER_PRODUCT_KEYS, "event"
    )


def _with_prior_cancelled_units(matched: DataFrame) -> DataFrame:
    """Add `taken`, the running total of units in prior cancellations of the same purchase."""
    cancelled_units = F.col("cancelled_quantity") * F.col("count")
    keyed = matched.select("*", _purchase_key(F.col("event.invoice_ts")))
    order_by = ["invoice_ts", "invoice_no", "cancelled_quantity"]
    return with_preceding_total(
        keyed, ["purchase"], order_by, cancelled_units, "taken"
    ).drop("purchase")
