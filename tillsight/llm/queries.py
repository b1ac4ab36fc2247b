"""Queries that run each corpus operator with its production settings.

Each query takes a Spark session and a data directory containing the `documents`, `pages` and
`benchmark` tables. It reads its full input table and returns a compact report with one row per
document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.decontamination import with_contamination_matches
from tillsight.llm.documents import sanitize_text
from tillsight.llm.extraction import extract_main_text
from tillsight.llm.identifiers import KINDS
from tillsight.llm.language import fit_language_model
from tillsight.llm.line_dedup import drop_repeated_lines
from tillsight.llm.mixing import plan_mix
from tillsight.llm.near_duplicates import near_duplicate_classes
from tillsight.llm.personal_data import with_personal_data
from tillsight.llm.quality import evaluate_document_quality
from tillsight.llm.token_counts import total_tokens, with_prefix_counts
from tillsight.llm.token_store import ids_checksum, write_tokens
from tillsight.plans.scratch import scratch_folder
from tillsight.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 2048
N_FOLDS, HELD_OUT_FOLD = 4, 2


def read_corpus(
    spark: SparkSession, sf_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(sf_dir, table_name))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix the size of the corpus."""
    return plan_mix(read_corpus(spark, sf_dir), SOURCE_WEIGHTS).report()


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` quarter from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS
    documents = read_corpus(spark, sf_dir).withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return model.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's contamination flag, benchmark match count and closest match."""
    annotated = with_contamination_matches(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "benchmark")
    )
    closest_match = F.array_min(
        F.arrays_zip(F.col("leaks.distance"), F.col("leaks.item_id"))
    )
    return annotated.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        closest_match["item_id"].alias("item_id"),
        closest_match["distance"].alias("distance"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class."""
    return near_duplicate_classes(read_corpus(spark, sf_dir))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's dropped line count and a hash of its deduplicated text."""
    deduped = drop_repeated_lines(read_corpus(spark, sf_dir).select("doc_id", "text"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", digest)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, sf_dir, "pages"))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum."""
    stored_docs = write_tokens(
        read_corpus(spark, sf_dir), scratch_folder(spark, "tokens")
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", ids_checksum().alias("ids_crc32")
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a hash of the format-based matches."""

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", span_strings)

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    return with_personal_data(
        read_corpus(spark, sf_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's quality metrics, source-level check result and `kept` flag."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = (
        "base_failed",
        "kept",
        "rules_failed",
        "host_failure_rate",
        "host_rejected",
    )
    return evaluate_document_quality(read_corpus(spark, sf_dir)).select(
        "doc_id", *metric_cols, *result_cols
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    counts = with_prefix_counts(read_corpus(spark, sf_dir)).select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        total_tokens().alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
