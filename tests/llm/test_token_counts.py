"""Precomputed prefix token counts match tokenizing each prefix separately."""

from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_tokenizer,
    with_conflicting_columns,
)
from tillsight.errors import TillsightError
from tillsight.llm.kernels.prefixes import PrefixCounter
from tillsight.llm.token_counts import (
    TOKENIZER,
    tokens_in_prefix,
    total_tokens,
    truncate_to_budget,
    with_prefix_counts,
)

REFERENCE_TOKENIZER = load_tokenizer(TOKENIZER)
COUNTER = PrefixCounter(REFERENCE_TOKENIZER.to_str())
FRAGMENTS = [*"aelrstv'!1 \nİß̣́한😀", "the", "ing", "<|endoftext|>"]


def n_tokens(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids)


def reference_prefix_counts(text):
    return [n_tokens(text[:length]) for length in range(1, len(text or "") + 1)]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=12)
)
def test_prefix_counter_matches_reference_tokenizer(text):
    assert list(accumulate(COUNTER(text))) == reference_prefix_counts(text)


def test_token_counts_and_truncation_match_reference_tokenizer(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 40),
        "a" * 300,
        "international " * 5,
        "international " * 5,
    ]
    documents_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    columns = {
        "all": total_tokens(),
        "nine": tokens_in_prefix(9),
        "cut": truncate_to_budget(3),
    }
    rows = with_prefix_counts(documents_df).withColumns(columns).collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        text, counts = row.text or "", reference_prefix_counts(row.text)
        assert row.prefix_tokens == counts
        assert (row.all, row.nine) == (n_tokens(text), n_tokens(text[:9]))
        assert (
            row.cut
            == text[: max(n for n, count in enumerate([0, *counts]) if count <= 3)]
        )


def test_counts_long_texts_and_words_without_truncation(spark):
    texts = [prose(2, 500) * 400, prose(3, 20_000).replace(" ", ""), "é" * 30_000]
    counts_df = with_prefix_counts(documents(spark, enumerate(texts))).select(
        total_tokens()
    )
    assert [row[0] for row in counts_df.collect()] == [n_tokens(text) for text in texts]


def test_accepts_empty_input_and_rejects_unsupported_tokenizer(spark):
    assert with_prefix_counts(documents(spark, [])).collect() == []
    with pytest.raises(TillsightError, match="word ends"):
        with_prefix_counts(documents(spark, []), "byte_bpe_50k.json")
