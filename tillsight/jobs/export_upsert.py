"""Incrementally upsert clean lines from new and redelivered CSV files.

Three tables are committed atomically, so an interrupted run neither loses nor duplicates data:

* `ledger`: all loaded deliveries. Determines the latest delivery of each file.
* `delivered_lines`: purchases from the loaded deliveries. Read them with `read_current_lines`.
* `quarantine`: malformed files and records from all loaded deliveries.

Batches are append-only, so a redelivered file costs no more than a new one. Superseded lines are
physically removed when small writes are compacted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import quarter_start
from tillsight.jobs.ingest import STORED_CLEAN_COLUMNS, filter_new_deliveries
from tillsight.operators import parsing
from tillsight.plans.concurrency import run_concurrently
from tillsight.plans.joins import lookup_join
from tillsight.plans.scratch import materialize, materialize_by
from tillsight.schemas import DELIVERY_COLUMNS
from tillsight.sources.exports import parse_deliveries, summarize_latest_deliveries
from tillsight.sources.published import PublishedTables, collect_partition_values

LINES_TABLE = "delivered_lines"


def upsert_exports(
    deliveries: DataFrame, output: str, time_format: str | None = None
) -> PublishedTables:
    """Load deliveries not yet in the ledger, in one batch per quarter, oldest first.

    Deliveries may be replayed or arrive out of order: an older one never replaces a newer one.
    """

    def parse(records: DataFrame) -> DataFrame:
        return parsing.clear_valid_raw_text(
            parsing.parse_purchases(records, time_format)
        )

    tables = PublishedTables(deliveries.sparkSession, output)
    new_deliveries = filter_new_deliveries(deliveries, tables)
    # Parse all payloads in a single pass, regardless of the source table's layout.
    records = parse_deliveries(new_deliveries, parse, _partition_by_quarter)
    ledger_entries = materialize(
        _with_quarter(new_deliveries.select(*DELIVERY_COLUMNS))
    )
    for quarter in collect_partition_values(ledger_entries, "quarter"):
        in_batch = F.col("quarter") == quarter
        _merge_batch(tables, records.filter(in_batch), ledger_entries.filter(in_batch))
    if "ledger" not in tables:
        # No deliveries yet. Publish empty tables so downstream reads still work.
        _merge_batch(tables, records, ledger_entries)
    return tables


def read_current_lines(tables: PublishedTables) -> DataFrame:
    """Return the purchases from the latest delivery of each file."""
    return _drop_superseded_lines(tables.read(LINES_TABLE), tables.read("ledger"))


def summarize_stored_files(tables: PublishedTables) -> DataFrame:
    """Return the latest delivery of each file with its stored line count and revenue."""
    revenue = F.sum("line_total").cast("double").alias("revenue")
    totals = (
        tables.read(LINES_TABLE)
        .groupBy("file_id")
        .agg(F.count("*").alias("n_lines"), revenue)
    )
    files = summarize_latest_deliveries(tables.read("ledger")).join(
        totals, "file_id", "left"
    )
    return files.select(
        "file_name", "file_id", "n_deliveries", "n_lines", "revenue"
    ).fillna(0)


def _with_quarter(frame: DataFrame) -> DataFrame:
    return frame.withColumn("quarter", quarter_start("received_at"))


def _partition_by_quarter(frame: DataFrame) -> DataFrame:
    return materialize_by(_with_quarter(frame), "quarter")


def _drop_superseded_lines(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    superseded_ids = ledger.select("file_id").subtract(
        summarize_latest_deliveries(ledger).select("file_id")
    )
    return lookup_join(lines, materialize(superseded_ids), "file_id", "left_anti")


def _merge_batch(
    tables: PublishedTables, records: DataFrame, ledger_entries: DataFrame
) -> None:
    ledger_entries = ledger_entries.drop("quarter")
    lines = records.filter(parsing.is_valid_record()).selectExpr(*STORED_CLEAN_COLUMNS)
    ledger = ledger_entries.union(tables.read_or_empty("ledger", ledger_entries))
    appends = [
        partial(
            tables.append,
            LINES_TABLE,
            lines,
            fold=partial(_drop_superseded_lines, ledger=ledger),
        ),
        partial(tables.append, "ledger", ledger_entries.hint("rebalance")),
        partial(
            tables.append,
            "quarantine",
            parsing.get_quarantined_records(records).hint("rebalance"),
        ),
    ]
    run_concurrently(tables.spark, appends)
    tables.commit()
