"""Parse CSV export deliveries into records, from a table of payloads or a folder of files.

Spark's CSV reader takes one encoding for all files, cannot number records, and reads a file with
quoted line breaks in a single task. Exports are therefore read as bytes.

Every delivery yields a file-level row with `record_no` 0, which holds the header. A file whose
`status` is `ok` also yields a row for each `record` after the header.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.errors import TableError
from tillsight.functions import csv_text
from tillsight.functions.dates import to_utc_wall_time
from tillsight.plans.evaluation import evaluate_once
from tillsight.plans.joins import broadcast_if_small
from tillsight.plans.scratch import materialize
from tillsight.schemas import RECORD_COLUMNS, create_small_dataframe
from tillsight.sources.folders import get_file_status
from tillsight.sources.large_exports import parse_large_deliveries

# Maximum size of a delivery parsed by a single task. Larger ones are split across tasks.
ONE_TASK_BYTES = 16 * 2**20
SET_ASIDE = "set_aside"
FOLDER_OPTIONS = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": "true"}

Transform = Callable[[DataFrame], DataFrame]


def read_export_folder(
    spark: SparkSession, folder: str, whole_file_bytes: int = ONE_TASK_BYTES
) -> DataFrame:
    """Read the CSV files under a folder as deliveries, keyed by path, modification time and size.

    Small files are loaded into `payload`. Large files get a `path` instead and are read later.
    """
    try:
        files = spark.read.load(folder, "binaryFile", **FOLDER_OPTIONS)
    except AnalysisException as error:
        raise TableError(
            "export_files", f"is missing or unreadable at {folder}"
        ) from error
    delivery_columns = [
        F.xxhash64("path", "modified", "length").alias("file_id"),
        F.col("path").alias("file_name"),
        to_utc_wall_time(F.col("modified")).alias("received_at"),
        "modified",
    ]
    is_small = F.col("length") <= min(whole_file_bytes, ONE_TASK_BYTES)
    files_with_mtime = files.withColumn(
        "modified", F.col("_metadata.file_modification_time")
    )
    small_files = (
        files_with_mtime.filter(is_small)
        .drop("modificationTime")
        .unionByName(_find_empty_files(files))
    )
    small_files = small_files.select(
        *delivery_columns, F.col("content").alias("payload")
    )
    uri = F.col("_metadata.file_path").alias("uri")
    large_files = files_with_mtime.filter(~is_small).select(
        *delivery_columns, "path", uri
    )
    return small_files.unionByName(large_files, allowMissingColumns=True)


def _find_empty_files(files: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists but returns no rows for."""
    spark = files.sparkSession
    listed_uris = create_small_dataframe(
        spark, zip(files.inputFiles()), {"uri": "string"}
    )
    listed_uris = listed_uris.select(F.replace("uri", F.lit(":///"), F.lit(":/")))
    skipped_uris = listed_uris.subtract(
        files.select("_metadata.file_path")
    ).toLocalIterator()
    columns = {"path": "string", "modified": "bigint", "length": "bigint"}
    file_statuses = create_small_dataframe(
        spark, (get_file_status(spark, uri) for (uri,) in skipped_uris), columns
    )
    return file_statuses.filter("length = 0").selectExpr(
        "path", "timestamp_millis(modified) AS modified", "length", "X'' AS content"
    )


def summarize_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest `file_id` and `received_at`, plus `n_deliveries`, per `file_name`."""
    latest = F.max(F.struct("received_at", "file_id"))
    return deliveries.groupBy("file_name").agg(
        latest["file_id"].alias("file_id"),
        latest["received_at"].alias("received_at"),
        F.count("*").alias("n_deliveries"),
    )


def filter_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the latest delivery for each file name, determined without reading payloads."""
    latest_ids = broadcast_if_small(
        summarize_latest_deliveries(deliveries).select("file_id")
    )
    return deliveries.join(latest_ids, "file_id", "left_semi")


def parse_deliveries(
    deliveries: DataFrame,
    transform: Transform = lambda records: records,
    persist: Transform = materialize,
) -> DataFrame:
    """Parse all deliveries into `RECORD_COLUMNS`, then apply `transform` and `persist`.

    The payloads are scanned once; a second pass runs only if a large one was deferred. `transform`
    must preserve the `file_id` and `status` of every file that is not `ok`.
    """
    first_pass = persist(transform(parse_small_deliveries(deliveries)))
    is_deferred = F.col("status") == SET_ASIDE
    second_pass = parse_deferred_deliveries(deliveries, first_pass.filter(is_deferred))
    return (
        first_pass
        if second_pass is None
        else first_pass.filter(~is_deferred).unionByName(
            persist(transform(second_pass))
        )
    )


def parse_small_deliveries(deliveries: DataFrame) -> DataFrame:
    """Run the first pass. A large delivery yields only a file-level row with status `SET_ASIDE`.

    Records are not shuffled. Payloads are repartitioned if there are fewer input files than cores.
    """
    payload = F.when(F.octet_length("payload") <= ONE_TASK_BYTES, F.col("payload"))
    small_payloads = deliveries.withColumn("payload", payload)
    cores = deliveries.sparkSession.sparkContext.defaultParallelism
    if len(deliveries.inputFiles()) < cores:
        small_payloads = small_payloads.repartition(cores, "file_id")

    encoding = csv_text.encoding_name(csv_text.is_utf8(F.col("payload")))
    text = csv_text.decode_bytes(csv_text.strip_bom("payload"), F.col("encoding"))
    header = F.get("records", 0)
    status = F.when(F.isnull("payload"), SET_ASIDE).otherwise(
        csv_text.file_status(header)
    )
    output_records = F.when(F.col("status") == "ok", F.col("records")).otherwise(
        F.array(header)
    )
    return (
        small_payloads.withColumn("encoding", evaluate_once(encoding))
        .withColumn("records", evaluate_once(csv_text.split_records(text)))
        .withColumn("status", evaluate_once(status))
        .select("*", F.posexplode(output_records).alias("record_no", "record"))
        .withColumn("record_no", F.col("record_no").cast("long"))
        .selectExpr(*RECORD_COLUMNS)
    )


def parse_deferred_deliveries(
    deliveries: DataFrame, deferred: DataFrame
) -> DataFrame | None:
    """Parse the `file_id`s in the materialized `deferred` table, or return None if it is empty."""
    min_id, max_id = deferred.agg(F.min("file_id"), F.max("file_id")).first()
    if min_id is None:
        return None
    in_range = deliveries.filter(F.col("file_id").between(min_id, max_id))
    deferred_ids = broadcast_if_small(deferred.select("file_id"))
    return parse_large_deliveries(in_range.join(deferred_ids, "file_id", "left_semi"))
