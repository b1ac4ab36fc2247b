"""Split file contents into bounded-size blocks aligned to line boundaries."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from tillsight.kernels.batches import group_consecutive_by_key

BLOCK_COLUMNS = "split long, offset long, bytes binary"


def cut_payloads(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each `payload` into line-aligned blocks."""
    for batch in batches:
        for file_id, payload in zip(
            batch["file_id"].to_pylist(), batch["payload"], strict=True
        ):
            yield from _split_into_blocks(
                {"file_id": file_id, "split": 0}, 0, payload.as_py(), block_bytes
            )


def join_lines(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate the `line` values of each file `split` into blocks, preserving read order."""
    for (uri, split), chunks in group_consecutive_by_key(batches, ["uri", "split"]):
        offset = 0
        for chunk in chunks:
            data = b"\n".join([*chunk["line"].to_pylist(), b""])
            yield from _split_into_blocks(
                {"uri": uri, "split": split}, offset, data, block_bytes
            )
            offset += len(data)


def _split_into_blocks(
    source_keys: dict, offset: int, data: bytes, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    start = 0
    while start < len(data):
        stop = data.find(b"\n", start + block_bytes) + 1 or len(data)
        block = source_keys | {"offset": offset + start, "bytes": data[start:stop]}
        yield pa.RecordBatch.from_pylist([block])
        start = stop
