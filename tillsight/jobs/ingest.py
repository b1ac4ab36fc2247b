"""Ingestion jobs that load raw data into tables and route malformed records to `quarantine`."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.errors import UnreadableDateError
from tillsight.operators import parsing
from tillsight.operators.cleaning import (
    CLEAN_COLUMNS,
    clean_lines,
    has_malformed_customer_id,
    filter_not_null,
)
from tillsight.plans.joins import broadcast_if_small
from tillsight.schemas import DELIVERY_COLUMNS, SOURCE_COLUMNS
from tillsight.sources import exports
from tillsight.sources.published import PublishedTables, publish
from tillsight.sources.tables import validate_schema

RAW_COLUMNS = (*parsing.POSITION_COLUMNS, "file_name", "received_at", *parsing.FIELDS)
STORED_CLEAN_COLUMNS = (*parsing.POSITION_COLUMNS, *CLEAN_COLUMNS)


def clean_with_quarantine(raw: DataFrame, output: str) -> DataFrame:
    """Publish lines with a malformed customer ID as `quarantine`, and return the purchases.

    The purchases are a filter over `raw`, which is cheaper to recompute than to persist.
    """
    lines = validate_schema(raw, "invoice_lines", SOURCE_COLUMNS)
    malformed = raw.filter(has_malformed_customer_id())
    publish(
        output,
        {"quarantine": malformed.withColumn("reason", F.lit(parsing.BAD_CUSTOMER))},
    )
    return clean_lines(lines)


def land_exports(deliveries: DataFrame, output: str) -> PublishedTables:
    """Publish the valid records of every delivery as `raw_lines`."""
    tables = PublishedTables(deliveries.sparkSession, output)
    stage_raw_exports(deliveries, tables)
    return tables.commit()


def land_new_exports(deliveries: DataFrame, output: str) -> PublishedTables:
    """Append new deliveries to `raw_lines` and record them in the `ledger`."""
    tables = PublishedTables(deliveries.sparkSession, output)
    new_deliveries = filter_new_deliveries(deliveries, tables)
    if new_deliveries.select("file_id").isEmpty():
        return tables
    stage_raw_exports(new_deliveries, tables, append=True)
    tables.append("ledger", new_deliveries.select(*DELIVERY_COLUMNS).hint("rebalance"))
    return tables.commit()


def filter_new_deliveries(deliveries: DataFrame, tables: PublishedTables) -> DataFrame:
    """Return deliveries not yet loaded, skipping payloads older than the earliest new one."""
    if "ledger" not in tables:
        return deliveries
    loaded_ids = broadcast_if_small(tables.read("ledger").select("file_id"))
    new_deliveries = deliveries.join(loaded_ids, "file_id", "left_anti")
    # Predicate pushdown lets Spark skip files by modification time and row groups by file ID.
    pruning_col = "modified" if "modified" in deliveries.columns else "file_id"
    return new_deliveries.filter(
        F.col(pruning_col)
        >= new_deliveries.agg(F.min(pruning_col)).toArrow()[0][0].as_py()
    )


def clean_exports(
    deliveries: DataFrame,
    output: str,
    strict: bool = False,
    time_format: str | None = None,
) -> PublishedTables:
    """Publish the purchases in the latest delivery of each file as `clean_lines`.

    With `strict`, a purchase with an unparseable date fails the job and nothing is overwritten.
    """
    tables = PublishedTables(deliveries.sparkSession, output)
    stage_clean_exports(deliveries, tables, strict, time_format)
    return tables.commit()


def stage_raw_exports(
    deliveries: DataFrame, tables: PublishedTables, append: bool = False
) -> None:
    """Stage the output of `land_exports`, leaving the commit to the caller."""
    _stage_parsed(
        deliveries, parsing.parse_records, tables, "raw_lines", RAW_COLUMNS, append
    )


def stage_clean_exports(
    deliveries: DataFrame,
    tables: PublishedTables,
    strict: bool,
    time_format: str | None,
) -> None:
    """Stage the output of `clean_exports`, leaving the commit to the caller."""
    latest = exports.filter_latest_deliveries(deliveries)
    parse = partial(parsing.parse_purchases, time_format=time_format)
    _stage_parsed(
        latest, parse, tables, "clean_lines", STORED_CLEAN_COLUMNS, append=False
    )
    if strict:
        _raise_on_bad_dates(tables.read("quarantine"))


def _stage_parsed(
    deliveries: DataFrame,
    parse: exports.Transform,
    tables: PublishedTables,
    table_name: str,
    columns: Sequence[str],
    append: bool,
) -> None:
    """Write valid and malformed records directly to their tables: small deliveries, then large."""
    target_table = (
        F.when(F.col("status") == exports.SET_ASIDE, exports.SET_ASIDE)
        .when(parsing.is_malformed(), "quarantine")
        .when(parsing.is_valid_record(), table_name)
    )
    columns_by_table = {table_name: columns, "quarantine": parsing.QUARANTINE_COLUMNS}

    def parse_and_route(records: DataFrame) -> DataFrame:
        parsed = parsing.clear_valid_raw_text(parse(records))
        return filter_not_null(parsed.withColumn("table", target_table), "table")

    deferred = tables.write_routed(
        parse_and_route(exports.parse_small_deliveries(deliveries)),
        columns_by_table,
        append,
    )
    if (
        deferred_records := exports.parse_deferred_deliveries(deliveries, deferred)
    ) is not None:
        tables.write_routed(
            parse_and_route(deferred_records), columns_by_table, append=True
        )


def _raise_on_bad_dates(quarantine: DataFrame) -> None:
    bad_dates = quarantine.filter(F.col("reason") == parsing.BAD_DATE)
    if first := bad_dates.orderBy(*parsing.POSITION_COLUMNS).first():
        raise UnreadableDateError(
            f"record {first.record_no} of {first.file_name} has an unreadable date: {first.record}"
        )
