"""Test the predefined queries on the sample corpus against reference SQL, tokenizers and labels."""

import hashlib
import html
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import load_tokenizer
from tests.llm.test_personal_data import base_spans
from tests.support.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tillsight.llm import queries, queries_sql, token_counts, token_store
from tillsight.sources.tables import table_path


@pytest.fixture(scope="module")
def texts(medium_data):
    rows = (
        pq.read_table(table_path(medium_data, "documents"))
        .sort_by("doc_id")
        .to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.source_mix, queries_sql.SOURCE_SIZES),
        (queries.line_dedup, queries_sql.LINE_DEDUP),
        (queries.quality_rules, queries_sql.QUALITY_MEASURES),
    ],
    ids=["mix", "lines", "quality"],
)
def test_query_matches_reference_sql(spark, medium_data, query, sql):
    expected = run_sql(sql, medium_data)
    assert_same_rows(query(spark, medium_data).select(expected.schema.names), expected)


@pytest.mark.parametrize(
    ("query", "file", "n_added"),
    [
        (queries.token_counts, token_counts.TOKENIZER, 0),
        (queries.token_files, token_store.TOKENIZER, 1),
    ],
)
def test_token_counts_match_reference_tokenizer(
    spark, medium_data, texts, query, file, n_added
):
    encoded = load_tokenizer(file).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    expected = [
        (doc_id, len(ids) + n_added) for doc_id, ids in zip(texts, encoded, strict=True)
    ]
    assert (
        collect_sorted_rows(query(spark, medium_data), "doc_id", "n_tokens") == expected
    )


def test_personal_data_digest_matches_base_spans(spark, medium_data, texts):
    rows = queries.personal_data(spark, medium_data).collect()
    for row in rows:
        spans = [":".join(map(str, span)) for span in base_spans(texts[row.doc_id])]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))
    assert len(rows) == len(texts)


def test_reports_all_exact_benchmark_matches(spark, medium_data):
    sql = "SELECT doc_id FROM documents d SEMI JOIN benchmark b ON contains(d.text, b.text)"
    exact_match_ids = set(run_sql(sql, medium_data)["doc_id"].to_pylist())
    contaminated_df = queries.benchmark_leaks(spark, medium_data).where("contaminated")
    distances = dict(collect_sorted_rows(contaminated_df, "doc_id", "distance"))
    assert exact_match_ids and all(distances[doc_id] == 0 for doc_id in exact_match_ids)
    assert len(distances) < 2 * len(exact_match_ids)


def test_page_text_matches_article_element(spark, medium_data):
    def extract_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = (
        pq.read_table(table_path(medium_data, "pages")).sort_by("page_id").to_pylist()
    )
    expected = [(page["page_id"], extract_article_text(page["html"])) for page in pages]
    assert (
        collect_sorted_rows(queries.page_texts(spark, medium_data), "page_id", "text")
        == expected
    )


def test_quality_filter_agrees_with_labels(spark, medium_data):
    quality_df = queries.quality_rules(spark, medium_data).where("NOT base_failed")
    labelled_pdf = quality_df.join(
        queries.read_corpus(spark, medium_data, "labels"), "doc_id"
    ).toPandas()
    pass_rate = labelled_pdf.groupby("quality").kept.mean()
    assert pass_rate[1] > 0.98 and pass_rate[0] < 0.3
