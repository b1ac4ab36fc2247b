"""Exact token counts for every prefix of every text.

Truncating a text changes its final tokens, so the offsets from a single encoding cannot give the
token count of a truncated text. This module precomputes the count for each prefix and looks it up
with native Spark expressions. Once the counts are stored, token budget queries no longer need the
tokenizer.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.errors import TillsightError
from tillsight.llm.documents import apply_arrow_kernel, sanitize_text
from tillsight.llm.kernels.prefixes import count_prefixes, word_tables
from tillsight.llm.kernels.words import WorkerLocal
from tillsight.llm.vocabularies import read_vocabulary

TOKENIZER = "word_bpe_49k.json"
PREFIX_TOKENS_COLUMN = "prefix_tokens"


def with_prefix_counts(documents: DataFrame, tokenizer: str = TOKENIZER) -> DataFrame:
    """Add `prefix_tokens`: the number of tokens in the first 1, 2, ... code points of the text.

    Counts match the `tokenizers` library for a BPE model with an end-of-word suffix, without BOS or
    EOS tokens. A special token in the text counts as one token. Null or empty text yields an empty
    array. Rows are processed independently, without a shuffle, and all other columns are preserved.
    """
    tokenizer_json = read_vocabulary(tokenizer)
    if not json.loads(tokenizer_json)["model"].get("end_of_word_suffix"):
        raise TillsightError(
            f"prefix counts need a BPE with word ends, which {tokenizer} is not"
        )
    lookup_tables = WorkerLocal(
        documents.sparkSession.sparkContext, word_tables, tokenizer_json
    )
    prefix_counts = apply_arrow_kernel(
        count_prefixes, "array<int>", sanitize_text(), lookup_tables
    )
    return documents.withColumn(PREFIX_TOKENS_COLUMN, prefix_counts)


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return tokens_in_prefix(F.size(PREFIX_TOKENS_COLUMN))


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the text truncated to `n_chars` code points."""
    last_index = F.least(F.lit(n_chars), F.size(PREFIX_TOKENS_COLUMN)).cast("int") - 1
    return F.coalesce(F.get(PREFIX_TOKENS_COLUMN, last_index), F.lit(0)).cast("long")


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length, in code points, of the longest prefix with at most `budget` tokens.

    Prefix counts are not monotonic: they can decrease towards the end of a word.
    """
    within_budget = F.transform(
        F.reverse(PREFIX_TOKENS_COLUMN), lambda count: count <= budget
    )
    position_from_end = F.nullif(F.array_position(within_budget, True), F.lit(0))
    return F.coalesce(F.size(PREFIX_TOKENS_COLUMN) - position_from_end + 1, F.lit(0))


def truncate_to_budget(budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most `budget` tokens."""
    return F.left(sanitize_text(), longest_prefix_within(budget).cast("int"))
