"""Test the segment filter and bit-parallel edit distance against a full edit distance matrix."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    prose,
    with_conflicting_columns,
)
from tillsight.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    with_contamination_matches,
)
from tillsight.llm.kernels.edits import substring_edit_distance


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 700])
def test_no_false_negatives_or_false_positives(spark, block_bytes):
    rng = random.Random(0)
    items = [rng.choices("abc", k=rng.randint(3, 22)) for _ in range(25)]
    texts = [rng.choices("abc", k=rng.randint(0, 90)) for _ in range(80)]
    df = documents(spark, enumerate(map(" ".join, texts)))
    matches_df = with_contamination_matches(
        df, benchmark(spark, map(" ".join, items)), block_bytes=block_bytes
    )
    rows = matches_df.orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        distances = [
            (n, reference_edit_distance(item, text)) for n, item in enumerate(items)
        ]
        assert row.leaks == [
            (n, edits) for n, edits in distances if edits <= len(items[n]) // 5
        ]


def test_drops_fuzzy_matches_and_keeps_clean_documents(spark):
    item = prose("item", 30)
    contaminated = [
        f"{prose(1, 150_000)} {item}",
        item.upper().replace(" ", ",\n"),
        replace_words(item, range(2, 30, 5)),
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        replace_words(item, range(1, 29, 4)),
        prose(2, 50),
        prose(2, 50),
    ]
    df = with_conflicting_columns(
        documents(spark, [(7, text) for text in contaminated + clean])
    )
    clean_df = drop_contaminated(df, benchmark(spark, [item, item, None, "", "?!"]))
    assert clean_df.columns == df.columns
    assert [row.text for row in clean_df.collect()] == clean


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(documents(spark, [(1, "text")]), benchmark(spark, [])).count()
        == 1
    )
    assert drop_contaminated(documents(spark, []), benchmark(spark, ["text"])).isEmpty()
