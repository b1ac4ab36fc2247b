"""Incrementally update customer RFM features from newly loaded lines.

Each increment writes to two append-only tables, committed together with the applied line keys:

* `customers`: per-customer deltas from each increment, summed at read time. Recency is also
  derived at read time, so it is relative to the latest sale for every customer.
* `invoices`: the invoices already counted, because one invoice can span several loads.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import timestamp_literal, month_end
from tillsight.jobs.increments import (
    add_to_set,
    select_line_keys,
    record_applied,
    unapplied_lines,
)
from tillsight.operators.cleaning import filter_not_null
from tillsight.operators.rfm import FEATURES, INVOICE_KEYS, with_recency
from tillsight.plans.concurrency import run_concurrently
from tillsight.plans.scratch import materialize, materialize_by
from tillsight.sources.published import PublishedTables, collect_partition_values


def merge_new_loads(
    lines: DataFrame, output: str, base_before: date
) -> PublishedTables:
    """Merge the clean lines that have not been applied yet, one commit per increment.

    Lines loaded before `base_before` form the first increment, followed by one per load month.
    A load may arrive in parts and out of order, and a restart processes only the remaining lines.
    """
    tables = PublishedTables(lines.sparkSession, output)
    new_lines = unapplied_lines(lines, tables)
    is_base_load = F.col("loaded_at") < timestamp_literal(base_before)
    load_date = F.when(is_base_load, base_before - timedelta(days=1)).otherwise(
        month_end("loaded_at")
    )
    by_load = _aggregate_invoices(
        new_lines.withColumn("load", load_date)
    ), select_line_keys(new_lines).withColumn("load", load_date)
    invoices, line_keys = run_concurrently(
        tables.spark, [partial(materialize_by, df, "load") for df in by_load]
    )
    for increment in collect_partition_values(invoices, "load"):
        in_increment = F.col("load") == increment
        _merge(invoices.filter(in_increment), line_keys.filter(in_increment), tables)
    if "customers" not in tables:
        # No loads yet. Publish empty tables so downstream reads still work.
        _merge(invoices, line_keys, tables)
    return tables


def stored_features(tables: PublishedTables, changed_since: date) -> DataFrame:
    """Return the current features with each customer's change type since `changed_since`."""
    cutoff = timestamp_literal(changed_since)
    change_type = (
        F.when(F.col("first_loaded_at") >= cutoff, "inserted")
        .when(F.col("last_loaded_at") >= cutoff, "updated")
        .otherwise("untouched")
    )
    features = with_recency(
        materialize(_aggregate_customer_totals(tables.read("customers")))
    )
    return features.select("customer_id", *FEATURES, change_type.alias("change"))


def _aggregate_invoices(lines: DataFrame) -> DataFrame:
    return lines.groupBy("load", *INVOICE_KEYS).agg(
        F.max("invoice_ts").alias("last_purchase"),
        F.sum("line_total").alias("monetary"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def _merge(invoices: DataFrame, line_keys: DataFrame, tables: PublishedTables) -> None:
    def append_totals() -> None:
        invoice_keys = filter_not_null(invoices, "invoice_no").select(*INVOICE_KEYS)
        new_invoices = add_to_set(
            tables, "invoices", invoice_keys, INVOICE_KEYS
        ).withColumn("frequency", F.lit(1))
        parts = invoices.unionByName(new_invoices, allowMissingColumns=True)
        tables.append(
            "customers",
            _aggregate_customer_totals(parts),
            fold=_aggregate_customer_totals,
        )

    run_concurrently(
        tables.spark,
        [append_totals, partial(record_applied, line_keys.drop("load"), tables)],
    )
    tables.commit()


def _aggregate_customer_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.coalesce(F.sum("frequency"), F.lit(0)).alias("frequency"),
        F.sum("monetary").alias("monetary"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
