"""Queries on the delivered CSV files in `export_files`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs import analysis, export_upsert, ingest
from tillsight.operators import parsing
from tillsight.plans.scratch import scratch_folder
from tillsight.sources.exports import parse_deliveries, filter_latest_deliveries
from tillsight.sources.tables import read_table


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all deliveries in a raw table and return the parseable records, typed and numbered."""
    deliveries = read_table(spark, data_dir, "export_files")
    tables = ingest.land_exports(deliveries, scratch_folder(spark, "raw-exports"))
    return tables.read("raw_lines").drop("file_name", "received_at")


def clean_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the purchases in each file's latest delivery, with timestamps and totals."""
    deliveries = read_table(spark, data_dir, "export_files")
    tables = ingest.clean_exports(deliveries, scratch_folder(spark, "clean-exports"))
    return tables.read("clean_lines")


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files and records quarantined during cleaning, for correction upstream."""
    deliveries = read_table(spark, data_dir, "export_files")
    return parsing.get_quarantined_records(
        parse_deliveries(filter_latest_deliveries(deliveries), parsing.cleaning_faults)
    )


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's encoding, header status and record counts by parse outcome."""
    return parse_deliveries(
        read_table(spark, data_dir, "export_files"), parsing.file_report
    )


def upsert_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries in quarterly batches and summarize the stored data per file name."""
    deliveries = read_table(spark, data_dir, "export_files")
    tables = export_upsert.upsert_exports(
        deliveries, scratch_folder(spark, "current-exports")
    )
    return export_upsert.summarize_stored_files(tables)


def analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis on the exports and return each output's row count and control total."""
    deliveries = read_table(spark, data_dir, "export_files")
    tables = analysis.run_analysis(deliveries, scratch_folder(spark, "analysis"))
    return analysis.control_totals(tables)
