"""Token stores round-trip exactly and use the configured Parquet layout."""

import random
import struct
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_tokenizer,
    with_conflicting_columns,
)
from tillsight.errors import TillsightError
from tillsight.llm.kernels.encoding import Encoder
from tillsight.llm.token_store import (
    TOKENIZER,
    StorageLayout,
    ids_checksum,
    write_tokens,
)

FRAGMENTS = [*"a1.'s  \n\n\t\r  \x85é日<×!", "<|endoftext|>"]
REFERENCE_TOKENIZER = load_tokenizer(TOKENIZER)
ENCODER = Encoder(REFERENCE_TOKENIZER.to_str())


@pytest.mark.parametrize("file", [TOKENIZER, "word_bpe_49k.json"])
def test_stored_ids_offsets_and_checksums_match_reference(
    spark, output, configure, file
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(0)
    tokenizer = load_tokenizer(file)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(2000)]
    texts = [*EDGE_CASE_TEXTS, *random_texts, prose(1, 1000) * 200]
    input_df = with_conflicting_columns(
        documents(spark, reversed(list(enumerate(texts))))
    )
    stored_df = (
        write_tokens(input_df, output, file)
        .documents()
        .withColumn("crc", ids_checksum())
    )
    rows = stored_df.orderBy("doc_id").collect()

    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert [row.ids for row in rows] == expected
    assert [row.start for row in rows] == [0, *accumulate(map(len, expected))][:-1]
    packed_ids = (struct.pack(f"<{len(ids)}I", *ids) for ids in expected)
    assert [row.crc for row in rows] == list(map(zlib.crc32, packed_ids))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    ids, offsets = ENCODER(pa.array(texts))
    expected = [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


def test_token_range_spans_documents_and_shards(spark, output, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(n // 2, prose(n // 3, n % 7), "en") for n in range(200)] + [
        (None, "no id")
    ]
    store = write_tokens(documents(spark, rows), output, metadata=["lang"])
    stored = store.documents().orderBy("start").collect()
    assert [(row.doc_id, row.lang) for row in stored[:3]] == [
        (None, None),
        (0, "en"),
        (0, "en"),
    ]
    assert len(stored) == 201 and store.shards().count() > 3
    tokens = [token for row in stored for token in row.ids]
    for start, stop in [
        (0, 1),
        (5, 9),
        (17, len(tokens) - 3),
        (4, 4),
        (len(tokens), 10**9),
    ]:
        chunks = store.token_range(start, stop).orderBy("start").collect()
        assert [token for chunk in chunks for token in chunk.ids] == tokens[start:stop]


@pytest.mark.parametrize(
    ("encoding", "named"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_encodings_row_groups_and_page_indexes(spark, output, encoding, named):
    layout = StorageLayout(encoding, row_group_bytes=2**16, page_bytes=2**14)
    write_tokens(
        documents(spark, [(n, prose(n, 60)) for n in range(1500)]),
        output,
        layout=layout,
    )
    footer = pq.read_metadata(min(Path(output, "tokens").glob("*.parquet")))
    row_group = footer.row_group(0)
    columns = {
        c.path_in_schema: c for c in map(row_group.column, range(row_group.num_columns))
    }
    assert footer.num_row_groups > 2
    filtered = pq.read_table(
        f"{output}/tokens", columns=["ids"], filters=[("doc_id", "=", 700)]
    )
    assert REFERENCE_TOKENIZER.decode(filtered["ids"][0].as_py()[:-1]) == prose(700, 60)
    assert named in columns["ids.array"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(
        column.has_column_index and column.has_offset_index
        for column in columns.values()
    )


def test_reads_empty_store_and_rejects_overwrite_and_reserved_column(spark, output):
    assert write_tokens(documents(spark, []), output).documents().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, []), output)
    with pytest.raises(TillsightError, match="shard"):
        write_tokens(
            with_conflicting_columns(documents(spark, [])), output, metadata=["shard"]
        )
