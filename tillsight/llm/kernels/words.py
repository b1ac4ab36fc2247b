"""Word-level caching, so that repeated words are processed only once.

Texts are split into chunks of roughly one word. Arrow deduplicates the chunks and maps the results
back to every occurrence, so Python only processes chunks missing from the worker's cache.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext

from tillsight.llm.kernels.arrays import to_binary_array, from_binary

MAX_CACHE_BYTES = 64 * 2**20

ANY = range(256)
VISIBLE = range(0x21, 0x7F)
LETTERS = string.ascii_letters.encode()
# UTF-8 continuation bytes of the letters from U+00C0 to U+00FF.
ACCENTED_BYTES = set(range(0x80, 0xC0)) - {0x97, 0xB7}
# Punctuation that never appears in a contraction or a special token such as <|endoftext|>.
PUNCTUATION = b'!"#$%&()*,-.:;?'
# Bytes that cannot start whitespace or a special token.
WORD_START_BYTES = set(range(0x21, 0x100)) - {ord("<"), 0xC2, 0xE1, 0xE2, 0xE3}

# Allowed values for the two bytes before and the two bytes after a split point.
SPLIT_RULES = [
    (ANY, ANY, b" ", WORD_START_BYTES),
    (ANY, VISIBLE, b" \n", ANY),
    (VISIBLE, b"\n", WORD_START_BYTES, ANY),
    (ANY, LETTERS, PUNCTUATION, ANY),
    (b"\xc3", ACCENTED_BYTES, PUNCTUATION, ANY),
]

Chunks = tuple[pa.BinaryArray, np.ndarray]


def split_into_words(texts: pa.Array) -> Chunks:
    """Split texts into chunks and return them with each text's chunk offsets.

    `SPLIT_RULES` defines boundaries that byte-level and word-end BPE tokenizers never merge or
    look across. One bit per rule records whether a byte is allowed in each of the four positions.
    """
    data, offsets = from_binary(texts, np.uint8)
    raw = data.tobytes()
    rule_mask = np.full(len(data) + 1, 0xFF, np.uint8)
    for position, allowed in enumerate(zip(*SPLIT_RULES)):
        flags = sum(
            np.isin(ANY, list(values)) << rule for rule, values in enumerate(allowed)
        )
        byte_flags = np.frombuffer(raw.translate(bytes(flags.tolist())), np.uint8)
        rule_mask[2:-2] &= byte_flags[position:][: len(rule_mask[2:-2])]
    rule_mask[np.add.outer(offsets, [-1, 1]).clip(0, len(data))] = 0
    return split_at(data, offsets, rule_mask > 0)


def split_at(data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray) -> Chunks:
    """Split `data` at the text `offsets` and at `split_points`, given as indices or a mask."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class ChunkCache:
    """A cache of `compute` results per chunk, cleared when it exceeds `MAX_CACHE_BYTES`."""

    def __init__(self, compute: Callable[[pa.BinaryArray], pa.Array]):
        self._compute = compute
        self._forget()

    def __call__(self, chunks: pa.BinaryArray) -> pa.Array:
        if self._chunks.nbytes + self._results.nbytes > MAX_CACHE_BYTES:
            self._forget()
        encoded = chunks.dictionary_encode()
        # Look up cached chunks in the batch dictionary, since it makes the smaller hash table.
        batch_idx = (
            pc.index_in(self._chunks, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(encoded.dictionary), -1, np.int32)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        misses = encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._chunks) + np.arange(len(misses))
        self._results = pa.concat_arrays([self._results, self._compute(misses)])
        self._chunks = pa.concat_arrays([self._chunks, misses])
        return self._results.take(cache_idx).take(encoded.indices)

    def joined(
        self, chunks: pa.BinaryArray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Flatten list-valued results and return the values with each text's offsets."""
        lists = self(chunks)
        return lists.values.to_numpy(), lists.offsets.to_numpy()[offsets].astype(
            np.int64
        )

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.binary())
        self._results = self._compute(self._chunks)


class WorkerLocal:
    """A value initialized lazily once per Python worker and retained while its tasks use it.

    Workers cache broadcast variables between tasks, so an empty broadcast list serves as storage.
    """

    def __init__(
        self, context: SparkContext, factory: Callable[..., Any], *args: object
    ):
        self._place = context.broadcast([])
        self._make = factory
        self._arguments = args

    def get(self) -> Any:
        """Return this worker's value, creating it on first access."""
        if not self._place.value:
            self._place.value.append(self._make(*self._arguments))
        return self._place.value[0]


def decode_chunks(chunks: pa.BinaryArray) -> list[str]:
    """Decode chunks to Python strings. Chunks must be split on character boundaries."""
    return chunks.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
