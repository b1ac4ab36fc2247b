"""Streaming ingestion of CSV exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillsight.jobs.ingest import land_new_exports, stage_raw_exports
from tillsight.sources.exports import read_export_folder
from tillsight.streaming.runner import poll, publish_batches


def land_exports(
    deliveries: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each delivery once: parsed records to `raw_lines`, malformed ones to `quarantine`."""
    return publish_batches(
        deliveries, partial(stage_raw_exports, append=True), output, every
    )


def ingest_folder(
    spark: SparkSession, folder: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Ingest new or replacement CSV files moved into `folder`, in the same way as `land_exports`.

    The folder is listed on every batch because Spark's file source never reads a path twice.
    """
    return poll(
        spark,
        lambda: land_new_exports(read_export_folder(spark, folder), output),
        every,
    )
