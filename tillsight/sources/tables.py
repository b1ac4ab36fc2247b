"""Readers for Parquet inputs, with schema validation before any processing starts."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillsight.errors import TableError
from tillsight.schemas import INPUTS, Columns, to_ddl

MAX_MODEL_ROWS = 1000
BATCH_BYTES_PER_CORE = 512 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in a data folder. It may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def validate_schema(df: DataFrame, name: str, expected: Columns) -> DataFrame:
    """Select the expected columns, or raise a `TableError` listing each missing or mistyped one."""
    actual = dict(df.dtypes)
    mismatches = [
        f"{column} is {actual.get(column, 'missing')}, expected {data_type}"
        for column, data_type in expected.items()
        if actual.get(column) != data_type
    ]
    if mismatches:
        raise TableError(name, "has wrong columns: " + "; ".join(mismatches))
    return df.selectExpr(*expected)


def read_validated_parquet(
    spark: SparkSession, path: str, name: str, expected: Columns
) -> DataFrame:
    """Read a Parquet table, raising `TableError` if it is unreadable or has the wrong schema."""
    try:
        df = spark.read.parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        raise TableError(name, f"is missing or unreadable at {path}") from error
    return validate_schema(df, name, expected)


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one of the known input tables from an explicit path."""
    return read_validated_parquet(spark, path, name, INPUTS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known input tables from a data folder."""
    return read_input(spark, table_path(data_dir, name), name)


def stream_input(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream one of the known input tables as its Parquet files arrive."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(to_ddl(INPUTS[name]))
        .parquet(path)
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that limits micro-batches by file count or bytes per core."""
    # By default, Spark skips files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream one of the known input tables from a data folder."""
    # Use a glob pattern so the path can be either a single file or a directory.
    return stream_input(spark, table_path(data_dir, f"{{{name}}}"), name)


def read_model_rows(
    spark: SparkSession, path: str, name: str, expected: Columns
) -> list[Row]:
    """Collect a model table, enforcing a row limit, no nulls and a unique first column."""
    rows = read_validated_parquet(spark, path, name, expected).take(MAX_MODEL_ROWS + 1)
    if len(rows) > MAX_MODEL_ROWS:
        raise TableError(name, f"has more than {MAX_MODEL_ROWS} rows")
    if any(value is None for row in rows for value in row):
        raise TableError(name, "has null values")
    if len({row[0] for row in rows}) < len(rows):
        raise TableError(name, f"repeats a value of {next(iter(expected))}")
    return rows
