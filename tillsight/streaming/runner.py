"""Start streaming queries that can stop at any time and resume with exactly-once semantics.

Each query checkpoints to `<output>/_checkpoint`, next to its results. No query sets a watermark,
because invoice lines that arrive months late must still be counted.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillsight.errors import TillsightError
from tillsight.plans.scratch import scratch_folder
from tillsight.sources.published import PublishedTables

BatchHandler = Callable[[DataFrame, PublishedTables], None]

# Without a watermark, state is unbounded, so it must be kept off the executor heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = threading.Lock()


def append_to_table(
    df: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to the Parquet table at `output`, using Spark's exactly-once file sink."""
    with _use_rocksdb_state_store(df.sparkSession):
        return _start(
            df.writeStream.format("parquet").option("path", output), output, every
        )


def publish_batches(
    df: DataFrame, handler: BatchHandler, output: str, every: str | None = None
) -> StreamingQuery:
    """Stage each micro-batch of new or updated rows with `handler` and commit it exactly once.

    The batch ID is committed with the tables, so a batch that is replayed after a restart is
    detected.
    """
    tables = PublishedTables(df.sparkSession, output)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        last_published_id = tables.notes.get("batch_id", -1)
        if batch_id < last_published_id:
            raise TillsightError(
                f"the checkpoint in {output} is older than the tables there"
            )
        if batch_id == last_published_id:
            # A replayed batch must still be evaluated, or Spark would not commit its state.
            batch.write.format("noop").mode("append").save()
            return
        handler(batch, tables)
        tables.notes["batch_id"] = batch_id
        tables.commit()

    with _use_rocksdb_state_store(df.sparkSession):
        writer = df.writeStream.outputMode("update").foreachBatch(publish_batch)
        return _start(writer, output, every)


def poll(
    spark: SparkSession, job: Callable[[], object], every: str | None
) -> StreamingQuery:
    """Run `job` at the interval `every`, or once if unset. The job must track its own progress."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    writer = ticks.writeStream.foreachBatch(lambda batch, batch_id: job())
    return _start(writer, scratch_folder(spark, "ticks"), every)


def _start(writer: DataStreamWriter, output: str, every: str | None) -> StreamingQuery:
    """Start the query with a trigger interval such as `1 minute`, or `availableNow` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint = f"{output.rstrip('/')}/_checkpoint"
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily set missing `ROCKSDB_STATE_STORE_CONF` keys so a new query inherits them."""
    with _stream_start_lock:
        missing_keys = [
            key for key in ROCKSDB_STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, ROCKSDB_STATE_STORE_CONF[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
