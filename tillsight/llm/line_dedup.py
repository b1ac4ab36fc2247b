"""Corpus-wide deduplication of boilerplate lines, such as notices and menus.

Most lines are unique. Two Bloom filters (hashes seen once and hashes seen twice) rule those out, so
only candidate duplicates are shuffled as text and counted exactly. A false positive adds a row to
that shuffle but never causes a line to be dropped. The filters scale with the corpus and are
sharded, so no machine holds a complete filter.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.documents import (
    ASCII_WHITESPACE,
    document_key,
    join_by_key,
    sanitize_text,
)
from tillsight.llm.kernels.bloom import partial_filters, seen_twice
from tillsight.plans.evaluation import let
from tillsight.plans.joins import lookup_join
from tillsight.plans.names import unique_column_name
from tillsight.plans.scratch import materialize_as_parquet
from tillsight.plans.tasks import num_shuffle_partitions

MIN_CHARS = 20
MIN_DOCUMENTS = 3

# Each hash sets one bit per quarter of a 64-bit cell, for a false positive rate below 1%.
BITS_PER_HASH = 4
LINES_PER_CELL = 4
LINES_PER_SHARD = 2**21


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove lines duplicated across documents from `text`, and add `n_lines` and `n_dropped`.

    Lines are compared by a normalized key: ASCII whitespace is trimmed and A-Z is lowercased. If a
    key has at least `min_chars` code points and appears in at least `min_documents` documents, its
    lines are dropped from all of them except the one with the largest `doc_id`.

    Null text is treated as one empty line. Rows with the same `doc_id` count as one document, and
    a null ID sorts lowest. All rows and other columns are preserved.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    candidates = _find_candidate_lines(documents.select("doc_id", "text"), min_chars)
    docs_by_key = candidates.select("key", "doc_key.doc_id").distinct().groupBy("key")
    key_counts = docs_by_key.agg(
        F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
    )
    duplicate_keys = materialize_as_parquet(
        key_counts.filter(F.col("n_documents") >= min_documents), "repeated-lines"
    )

    dropped_col = unique_column_name(documents, "_dropped")
    lines_to_drop = lookup_join(candidates, duplicate_keys, "key").filter(
        "NOT doc_key.doc_id <=> keeper"
    )
    drops_by_doc = lines_to_drop.groupBy("doc_key").agg(
        F.collect_set("line").alias(dropped_col)
    )
    joined = join_by_key(
        documents,
        document_key(),
        materialize_as_parquet(drops_by_doc, "dropped-lines"),
        "left",
    )
    n_dropped = F.coalesce(F.array_size(dropped_col), F.lit(0))
    deduped_text = let(
        _split_lines(), lambda lines: _join_lines_excluding(lines, F.col(dropped_col))
    )
    output_columns = {
        "n_lines": F.size(_split_lines()).cast("long"),
        "n_dropped": n_dropped.cast("long"),
        "text": F.when(n_dropped > 0, deduped_text).otherwise(sanitize_text()),
    }
    return joined.withColumns(output_columns).drop(dropped_col)


def find_candidate_duplicates(hashes: DataFrame) -> DataFrame:
    """Return rows whose `hash` is in the seen-twice filter: all duplicates plus false positives."""
    n_lines = max(hashes.count(), 1)
    n_shards = max(
        math.ceil(n_lines / LINES_PER_SHARD),
        num_shuffle_partitions(hashes.sparkSession),
    )
    cell = F.pmod(F.shiftright("hash", 16), F.lit(math.ceil(n_lines / LINES_PER_CELL)))
    bit_exprs = (
        f"shiftleft(1L, {16 * n} + int(hash >> {4 * n} & 15))"
        for n in range(BITS_PER_HASH)
    )
    probes = hashes.withColumns({"cell": cell, "bits": F.expr(" | ".join(bit_exprs))})

    filter_shards = probes.select("cell", "bits").mapInArrow(
        lambda batches: partial_filters(batches, n_shards),
        "bucket long, cells binary, once binary, twice binary",
    )
    twice_filter = filter_shards.groupBy("bucket").applyInArrow(
        seen_twice, "cell long, twice long"
    )
    twice_filter = materialize_as_parquet(
        twice_filter.filter(F.bit_count("twice") >= BITS_PER_HASH), "seen-twice"
    )
    return (
        lookup_join(probes, twice_filter, "cell")
        .filter("bits & twice = bits")
        .select(*hashes.columns)
    )


def _find_candidate_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return `doc_key`, `line` index and `key` for candidate duplicates of at least `min_chars`."""
    texts = documents.select(document_key().alias("doc_key"), "text")
    lines = texts.select(
        "doc_key", F.posexplode(_split_lines()).alias("line", "content")
    )
    long_lines = lines.filter(
        F.length(F.btrim("content", F.lit(ASCII_WHITESPACE))) >= min_chars
    )
    key_hash = F.xxhash64(_line_key(F.col("content"))).alias("hash")
    hashes = materialize_as_parquet(
        long_lines.select("doc_key", "line", key_hash), "line-hashes"
    )
    line_indices = (
        find_candidate_duplicates(hashes)
        .groupBy("doc_key")
        .agg(F.collect_set("line").alias("line"))
    )

    candidate_docs = join_by_key(
        documents,
        document_key(),
        materialize_as_parquet(line_indices, "suspects"),
        "inner",
    )
    line_keys = let(
        _split_lines(), lambda lines: F.transform("line", lambda i: _line_key(lines[i]))
    )
    keyed = candidate_docs.select(
        document_key().alias("doc_key"), "line", line_keys.alias("key")
    )
    return materialize_as_parquet(
        keyed.select("doc_key", F.inline(F.arrays_zip("line", "key"))), "suspect-lines"
    )


def _split_lines() -> Column:
    return F.split(sanitize_text(), "\n")


def _line_key(line: Column) -> Column:
    return F.translate(
        F.btrim(line, F.lit(ASCII_WHITESPACE)),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def _join_lines_excluding(lines: Column, excluded_indices: Column) -> Column:
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), excluded_indices
    )
    return F.concat_ws("\n", F.transform(retained_indices, lambda i: lines[i]))
