"""Detect benchmark contamination in a corpus, including lightly edited items.

An item allowed k word edits is split into k + 1 segments. By the pigeonhole principle, any match
contains one segment unchanged, so segment lookup has no false negatives. Only the window around a
hit is then verified against the item, using bit-parallel edit distance.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.documents import (
    document_key,
    apply_arrow_kernel,
    join_by_key,
    sanitize_text,
)
from tillsight.llm.kernels.edits import ItemIndex
from tillsight.plans.evaluation import evaluate_once
from tillsight.plans.joins import measure_size_bytes
from tillsight.plans.names import unique_column_name
from tillsight.plans.scratch import materialize

ERROR_RATE = 0.2
BLOCK_BYTES = 32 * 2**20


def with_contamination_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    output_col: str = "leaks",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `output_col` with the `item_id` and `distance` of each benchmark item in the text.

    A text matches an n-word item if some passage is within `error_rate * n` word insertions,
    deletions or substitutions of it. Case, punctuation and whitespace are ignored. Texts and items
    that are null or have no words never match; duplicate items count once. All rows are preserved.

    A benchmark of up to `block_bytes` is broadcast, so the corpus is not shuffled. A larger one is
    searched block by block and the matches are joined back, giving the same result.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = materialize(
        benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    )
    n_blocks = math.ceil(measure_size_bytes(items) / block_bytes)
    if n_blocks <= 1:
        return documents.withColumn(
            output_col, evaluate_once(F.sort_array(_search(items, error_rate)))
        )

    block_matches = []
    for block in range(n_blocks):
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        match = F.explode(_search(items.filter(in_block), error_rate)).alias("match")
        block_matches.append(
            materialize(documents.select(document_key().alias("doc_key"), match))
        )
    by_document = reduce(DataFrame.union, block_matches).groupBy("doc_key")
    matches = materialize(
        by_document.agg(F.sort_array(F.collect_set("match")).alias(output_col))
    )
    annotated = join_by_key(documents, document_key(), matches, "left")
    return annotated.withColumn(output_col, F.coalesce(output_col, F.array()))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop rows in which `with_contamination_matches` finds an item, preserving all columns."""
    matches_col = unique_column_name(documents, "_leaks")
    annotated = with_contamination_matches(
        documents, benchmark, error_rate, matches_col
    )
    return annotated.filter(F.size(matches_col) == 0).drop(matches_col)


def _search(items: DataFrame, error_rate: float) -> Column:
    match_type = (
        f"array<struct<item_id: {dict(items.dtypes)['item_id']}, distance: int>>"
    )
    return apply_arrow_kernel(
        ItemIndex(items.toArrow(), error_rate).search, match_type, sanitize_text()
    )
