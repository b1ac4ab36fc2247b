"""Five-stage pipeline that converts raw documents into training tokens.

Each stage consumes the previous stage's output. All but the last return rows of `documents`. Each
result is written to shared storage, so losing an executor requires recomputing at most the current
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm.decontamination import drop_contaminated
from tillsight.llm.mixing import plan_mix
from tillsight.llm.near_duplicates import drop_near_duplicates
from tillsight.llm.quality import drop_low_quality
from tillsight.llm.queries import SOURCE_WEIGHTS, read_corpus
from tillsight.llm.token_store import write_tokens
from tillsight.plans.names import unique_column_name
from tillsight.plans.scratch import scratch_folder, materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a low-quality host.

    Null and empty documents fail the rules.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of duplicate rows, identical texts and near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop only the documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, using each document at most three times.

    Documents with no words are dropped.
    """
    position_col = unique_column_name(docs, "mix_position")
    return (
        plan_mix(docs, SOURCE_WEIGHTS).mixed_documents(position_col).drop(position_col)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write a token store and read back each row's `start`, `n_tokens` and `ids`."""
    return write_tokens(docs, scratch_folder(spark, "tokens")).documents()


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_output", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    _, write_output = STAGES[-1]
    return write_output(spark, docs, sf_dir)
