"""Store token ids as Parquet list columns, laid out for predicate pushdown and column pruning.

A store is a directory with two tables. `tokens` is range-partitioned on the sort key, one file per
shard, with small row groups and page indexes: filters on `doc_id` or token position skip unrelated
pages, and metadata queries never read the ids. `shards` has one row per shard, with the position of
its first token. It is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tillsight.errors import TillsightError
from tillsight.llm.documents import (
    apply_arrow_kernel,
    small_arrow_batches,
    sanitize_text,
)
from tillsight.llm.kernels.encoding import Encoder, checksums, encode_rows
from tillsight.llm.kernels.words import WorkerLocal
from tillsight.llm.vocabularies import read_vocabulary
from tillsight.plans.settings import setting_enabled
from tillsight.plans.tasks import keyed_schema

TOKENIZER = "byte_bpe_50k.json"
# Use the legacy two-level list encoding, which all Parquet readers support and Spark writes faster.
LEGACY_PARQUET_SETTING = "spark.sql.parquet.writeLegacyFormat"
RESERVED_COLUMNS = {"text", "shard", "offset", "start", "n_tokens", "ids"}


@dataclass(frozen=True)
class StorageLayout:
    """Parquet row group, page and encoding settings. Sorted columns are always delta-encoded."""

    id_encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256

    def writer_options(self) -> dict[str, object]:
        """Return the options for the Parquet writer, which indexes every page it writes."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.size.statistics.enabled": False,
            "parquet.enable.dictionary#doc_id": False,
            "parquet.enable.dictionary#offset": False,
            "parquet.enable.dictionary#ids.array": self.id_encoding == "dictionary",
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store. All results are read from its files."""

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Return each shard's `start`, `n_tokens`, `n_documents` and `longest` document length."""
        return self.spark.read.parquet(f"{self.folder}/shards")

    def documents(self) -> DataFrame:
        """Return each document's `ids`, token count and global `start` position."""
        return self._located(self.spark.read.parquet(f"{self.folder}/tokens"))

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the token ids at positions `[start, stop)`, as one slice per document."""
        end = F.col("start") + F.col("n_tokens")
        overlaps = F.greatest("start", F.lit(start)) < F.least(end, F.lit(stop))
        shards = self.shards().filter(overlaps).orderBy("shard").collect()
        predicates = [
            (F.col("shard") == boundary.shard)
            & F.col("offset").between(
                start - boundary.start - boundary.longest, stop - boundary.start
            )
            for boundary in shards[:1] + shards[-1:]
        ]
        if len(shards) > 2:
            predicates.append(F.col("shard").between(shards[1].shard, shards[-2].shard))
        tokens = self.spark.read.parquet(f"{self.folder}/tokens")
        rows = self._located(
            tokens.filter(reduce(or_, predicates, F.lit(False)))
        ).filter(overlaps)
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(end, F.lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        return rows.withColumns({"start": slice_start, "n_tokens": length, "ids": ids})

    def _located(self, tokens: DataFrame) -> DataFrame:
        shard_starts = self.shards().select("shard", "start")
        joined = tokens.join(F.broadcast(shard_starts), "shard")
        return joined.withColumn("start", F.col("start") + F.col("offset")).drop(
            "shard", "offset"
        )


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer: str = TOKENIZER,
    eos_token_id: int = 0,
    order_by: str = "doc_id",
    metadata: Sequence[str] = (),
    layout: StorageLayout = StorageLayout(),
) -> TokenStore:
    """Tokenize each document in full, append `eos_token_id`, and write a new store to `folder`.

    Documents are sorted by `order_by` ascending, nulls first, with ties broken by a hash of the
    text. Null text is treated as empty and yields only the EOS token. Duplicate rows are kept. The
    `metadata` columns are stored alongside the ids; other columns are ignored. An existing store is
    never overwritten.
    """
    stored_columns = list(dict.fromkeys(["doc_id", order_by, *metadata]))
    if conflicts := RESERVED_COLUMNS.intersection(
        name.lower() for name in stored_columns
    ):
        raise TillsightError(
            f"rename {sorted(conflicts)}: a token store has such columns itself"
        )
    spark = documents.sparkSession
    encoder = WorkerLocal(spark.sparkContext, Encoder, read_vocabulary(tokenizer))

    # Use the input partition id as the last sort key so duplicate rows can be split across shards.
    shard = F.spark_partition_id().alias("shard")
    sort_keys = [order_by, F.xxhash64("text"), "doc_id", "shard"]
    rows = documents.select(shard, *stored_columns, sanitize_text().alias("text"))
    rows = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(shard, *stored_columns, "text")
    )
    schema = keyed_schema(
        rows, ["shard", *stored_columns], "offset long, n_tokens long"
    )
    schema.add("ids", ArrayType(IntegerType(), containsNull=False))
    tokens = rows.mapInArrow(
        lambda batches: encode_rows(batches, encoder, eos_token_id), schema
    )
    with setting_enabled(spark, LEGACY_PARQUET_SETTING), small_arrow_batches(spark):
        tokens.write.options(**layout.writer_options()).parquet(f"{folder}/tokens")

    shard_stats = (
        spark.read.parquet(f"{folder}/tokens")
        .groupBy("shard")
        .agg(
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
            F.max("n_tokens").alias("longest"),
        )
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_stats.withColumn("start", start).write.parquet(f"{folder}/shards")
    return TokenStore(spark, folder)


def ids_checksum(column: str = "ids") -> Column:
    """Compute the CRC-32 of each token id array, as little-endian unsigned 32-bit integers."""
    return apply_arrow_kernel(checksums, "long", F.col(column))
