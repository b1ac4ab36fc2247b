"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tillsight.errors import TillsightError
from tillsight.plans.settings import setting_enabled

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shared_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    with _shared_folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        path = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
        if not path:
            if sc.master.partition("[")[0] != "local":
                raise TillsightError(
                    f"set {SHARED_FOLDER_SETTING} to a folder all nodes share"
                )
            path = tempfile.mkdtemp(prefix="tillsight-")
        if checkpoint_dir is None:
            sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage and avoid recomputing it on reuse."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, for compression and column pruning."""
    path = scratch_folder(frame.sparkSession, prefix)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each write's shuffle files as soon as it finishes."""
    return setting_enabled(spark, SHUFFLE_CLEANUP_SETTING)


def materialize_by(frame: DataFrame, column: str) -> DataFrame:
    """Materialize a DataFrame as Parquet partitioned by `column`, for partition pruning."""
    path = scratch_folder(frame.sparkSession, f"by-{column}")
    frame.write.parquet(path, partitionBy=column)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
