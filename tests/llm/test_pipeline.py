"""Test that each pipeline stage removes exactly the documents it is meant to filter out."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    prose,
    load_tokenizer,
    with_conflicting_columns,
)
from tillsight.llm.token_store import TOKENIZER
from tillsight.sources.tables import table_path

ITEM = prose("item", 25)
CLEAN_DOCS = {n: prose(n, 120) for n in range(60)}
DUPLICATE_DOCS = {100: CLEAN_DOCS[1], 101: replace_words(CLEAN_DOCS[2], [60])}
CONTAMINATED_DOCS = {200: f"{prose('before', 40)} {ITEM} {prose('after', 30_000)}"}
LOW_QUALITY_DOCS = dict(
    enumerate(
        [*EDGE_CASE_TEXTS, "buy now " * 50, prose("bars", 60).replace(" ", " || ")], 300
    )
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline and returns its rows and each stage's input."""
    inputs = []

    def wrap_stage(stage):
        def record_and_run(spark, docs, sf_dir):
            inputs.append(docs)
            return stage(spark, docs, sf_dir)

        return record_and_run

    def write_and_run(df):
        df.write.parquet(table_path(str(tmp_path), "documents"))
        benchmark_df = spark.createDataFrame([(0, ITEM)], "item_id long, text string")
        benchmark_df.write.parquet(table_path(str(tmp_path), "benchmark"))
        return corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect(), inputs

    stages = [(name, wrap_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return write_and_run


def test_pipeline_end_to_end(spark, run):
    texts = CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | LOW_QUALITY_DOCS
    rows = [(n, text, None, ["a", "b", None][n % 3]) for n, text in texts.items()]
    df = with_conflicting_columns(documents(spark, [*rows, rows[0], (None,)]))
    token_rows, inputs = run(df)
    assert all(docs.columns == df.columns for docs in inputs)

    _, filtered, deduped, decontaminated, mixed = (
        Counter(row.doc_id for row in d.collect()) for d in inputs
    )
    assert filtered == Counter([0, *CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS])
    assert deduped == Counter([*CLEAN_DOCS, *CONTAMINATED_DOCS])
    assert decontaminated == Counter(list(CLEAN_DOCS))
    source_counts = Counter(doc_id % 3 for doc_id in mixed.elements())
    assert source_counts == pytest.approx({0: 37.5, 1: 15, 2: 7.5}, abs=0.5)

    tokenizer = load_tokenizer(TOKENIZER)
    assert Counter(row.doc_id for row in token_rows) == mixed
    assert all(
        tokenizer.decode(row.ids[:-1]) == CLEAN_DOCS[row.doc_id] for row in token_rows
    )


def test_empty_corpus_produces_empty_token_store(spark, run):
    token_rows, _ = run(documents(spark, []))
    assert token_rows == []
