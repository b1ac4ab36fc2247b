"""Near-duplicate detection using weighted MinHash over TF-IDF word shingles.

TF-IDF down-weights boilerplate shingles relative to a text's own content. However, a text with many
near duplicates looks like boilerplate itself, so a few edits would outweigh the shared content.
Texts are therefore also sketched and compared with uniform weights on their distinct shingles, and
the higher of the two similarities is used.

The steps are: compute shingle document frequencies; build MinHash signatures of each text's
weighted sets; split the signatures into LSH bands; compute exact similarity for texts that share a
band; and find connected components. Raw text is never shuffled. Texts and shingles are identified
by 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.band_links import link_within_bands
from tillsight.llm.documents import (
    document_key,
    join_by_key,
    small_arrow_batches,
    sanitize_text,
)
from tillsight.llm.kernels.arrays import HashIndex
from tillsight.llm.kernels.shingles import (
    count_shingles,
    build_postings,
    profile_rows,
    shared_postings,
)
from tillsight.llm.kernels.weighted_sets import CorpusStats, build_weighted_sets
from tillsight.plans.joins import lookup_join
from tillsight.plans.names import unique_column_name
from tillsight.plans.scratch import materialize, shuffle_cleanup, materialize_as_parquet
from tillsight.plans.tasks import keyed_schema, num_shuffle_partitions

POSTINGS_PER_BUCKET = 2**21

# A pilot sample identifies frequent shingles that could cause bucket skew. These are counted with
# partial aggregation instead. Sampling only affects how a shingle is counted, not its count.
PILOT_SHARE = 1 / 64
PILOT_MIN_ROWS = 4
MAX_COMMON_SHINGLES = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. The default bands miss 3 in a million pairs at similarity 0.8."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 5


def near_duplicate_classes(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `is_first` for each input row.

    Two texts are linked if the weighted Jaccard similarity of their shingles meets the threshold
    under either TF-IDF or uniform weights, ignoring case, punctuation and whitespace. A class is a
    connected component, identified by its smallest ID. Document frequencies are computed over all
    documents, counting exact duplicates once.

    A text shorter than one shingle is treated as a single shingle. A text with no words matches
    only its exact duplicates, and null text is treated as empty. Null IDs sort last. Duplicate rows
    get the same result.
    """
    return _assign_duplicate_classes(documents, config).select(
        "doc_key.doc_id", "class_id", "class_size", "is_first"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the first row of each near-duplicate class, preserving all columns."""
    duplicates = _assign_duplicate_classes(documents, config).filter(
        F.col("class_size") > 1
    )
    key_counts = duplicates.groupBy("doc_key", "is_first").count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    unique_docs = join_by_key(
        documents, document_key(), duplicate_keys.select("doc_key"), "left_anti"
    )
    repeated_first_keys = duplicate_keys.filter("is_first").select("doc_key")
    if repeated_first_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(documents, "_key")
    exact_duplicates = join_by_key(
        documents, document_key(), repeated_first_keys, "left_semi"
    )
    return unique_docs.union(
        exact_duplicates.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _assign_duplicate_classes(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    text = sanitize_text().alias("text")
    texts = documents.select("doc_id", document_key()["text_hash"].alias("key"), text)
    with small_arrow_batches(documents.sparkSession):
        profiles, weighted_sets = _compute_weighted_sets(texts, config)
    labels = link_within_bands(weighted_sets, config.threshold)
    members = materialize(
        lookup_join(profiles.select("doc_id", "key"), labels, "key", "left").select(
            F.struct("doc_id", F.col("key").alias("text_hash")).alias("doc_key"),
            F.coalesce("label", "key").alias("label"),
        )
    )
    first_key = F.min(F.struct(F.col("doc_key.doc_id").isNull(), "doc_key"))["doc_key"]
    classes = members.groupBy("label").agg(
        first_key.alias("first"), F.count("*").alias("size")
    )
    assignments = lookup_join(
        members, materialize(classes.filter("size > 1")), "label", "left"
    )
    first_key = F.coalesce("first", "doc_key")
    return assignments.select(
        "doc_key",
        first_key["doc_id"].alias("class_id"),
        F.coalesce("size", F.lit(1)).alias("class_size"),
        (first_key == F.col("doc_key")).alias("is_first"),
    )


def _compute_weighted_sets(
    texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return a compact profile per document and a sketched set per text that may have a match."""
    spark = texts.sparkSession
    shingle_words = config.shingle_words
    common = _find_common_shingles(texts, shingle_words)
    profile_schema = (
        "key long, size long, n_distinct long, common array<int>, common_tf array<int>"
    )
    profiles = texts.mapInArrow(
        lambda batches: profile_rows(batches, shingle_words, common),
        keyed_schema(texts, ["doc_id"], profile_schema),
    )
    profiles = materialize_as_parquet(profiles, "shingle-profiles")
    distinct_profiles = materialize_as_parquet(
        profiles.drop("doc_id").filter("size > 0").distinct(), "distinct-texts"
    )
    n_texts, n_shingles = distinct_profiles.agg(F.count("*"), F.sum("size")).first()
    corpus_stats = _compute_corpus_stats(distinct_profiles, n_texts, common)
    n_buckets = max(
        math.ceil((n_shingles or 0) / POSTINGS_PER_BUCKET),
        num_shuffle_partitions(spark),
    )

    postings_schema = "bucket long, key binary, shingle binary, tf binary"
    postings = (
        texts.select("key", "text")
        .mapInArrow(
            lambda batches: build_postings(batches, shingle_words, common, n_buckets),
            postings_schema,
        )
        .repartition(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: shared_postings(bucket, n_buckets),
            f"{postings_schema}, df binary",
        )
    )
    cogroup_inputs = [
        distinct_profiles.withColumn("bucket", F.pmod("key", F.lit(n_buckets))),
        postings,
    ]
    grouped_profiles, grouped_postings = (
        df.repartition(n_buckets, "bucket").groupBy("bucket") for df in cogroup_inputs
    )
    lsh_params = config.threshold, config.n_bands, config.band_rows
    weighted_sets = grouped_profiles.cogroup(grouped_postings).applyInArrow(
        lambda left, right: build_weighted_sets(left, right, corpus_stats, *lsh_params),
        "key long, rarity double, is_loner array<boolean>, bands array<long>,"
        " total double, n_distinct long, shingles binary, weights binary",
    )
    with shuffle_cleanup(spark):
        return profiles, materialize_as_parquet(weighted_sets, "weighted-sets")


def _find_common_shingles(texts: DataFrame, shingle_words: int) -> HashIndex:
    sample = texts.select("text").sample(PILOT_SHARE, seed=0)
    partial_counts = sample.mapInArrow(
        lambda batches: count_shingles(batches, shingle_words),
        "shingle long, count long",
    )
    counts = partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    frequent = counts.filter(F.col("count") >= PILOT_MIN_ROWS).orderBy(F.desc("count"))
    return HashIndex(
        frequent.limit(MAX_COMMON_SHINGLES).toArrow()["shingle"].to_numpy()
    )


def _compute_corpus_stats(
    distinct_profiles: DataFrame, n_texts: int, common: HashIndex
) -> CorpusStats:
    counts = (
        distinct_profiles.select(F.explode("common").alias("number"))
        .groupBy("number")
        .count()
    )
    shingle_indices, doc_counts = (column.to_numpy() for column in counts.toArrow())
    doc_freqs = np.zeros(len(common.hashes), np.int64)
    doc_freqs[shingle_indices] = doc_counts
    return CorpusStats(n_texts, common.hashes, doc_freqs)
