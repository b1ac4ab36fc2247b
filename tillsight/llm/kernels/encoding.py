"""Encode texts with the `tokenizers` library, caching per word when that gives identical ids."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tillsight.llm.kernels.arrays import to_list_array, slice_by_bytes, offsets_of
from tillsight.llm.kernels.words import (
    ChunkCache,
    WorkerLocal,
    decode_chunks,
    split_into_words,
)

WORDS_PER_CALL = 64
TOKEN_IDS_TYPE = pa.list_(pa.field("element", pa.int32(), nullable=False))

# An optional space followed by Latin, Greek or Cyrillic letters, which forms a single pre-token.
SINGLE_PIECE = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"

# The NUL byte and its token in a byte-level vocabulary.
SEPARATOR, SEPARATOR_TOKEN = "\0", "Ā"


class Encoder:
    """Encodes texts into a flat array of token ids and per-text offsets."""

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._unsplit = Tokenizer(tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._memo = (
            ChunkCache(self._encode_words)
            if _supports_per_word_encoding(tokenizer)
            else None
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._memo:
            return self._memo.joined(*split_into_words(texts))
        ids = self._encode_each(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _encode_words(self, chunks: pa.BinaryArray) -> pa.ListArray:
        words = chunks.view(pa.string())
        is_single = np.asarray(pc.match_substring_regex(words, SINGLE_PIECE))
        fallback_ids = self._encode_each(words.filter(~is_single))
        ids = pa.concat_arrays(
            [fallback_ids, self._encode_pieces(chunks.filter(is_single))]
        )
        positions = np.where(
            is_single, len(fallback_ids) + is_single.cumsum(), (~is_single).cumsum()
        )
        return ids.take(positions - 1)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return pa.array(
            [encode(text).ids for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def _encode_pieces(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Encode pre-tokens in batches, each followed by a separator byte that BPE never merges."""
        pieces, ids = decode_chunks(chunks), []
        for start in range(0, len(pieces), WORDS_PER_CALL):
            joined = SEPARATOR.join([*pieces[start : start + WORDS_PER_CALL], ""])
            ids += self._unsplit.encode_batch_fast([joined], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, np.int32)
        ends = np.flatnonzero(ids == self._unsplit.token_to_id(SEPARATOR_TOKEN))
        return to_list_array(
            np.delete(ids, ends), np.insert(ends - np.arange(len(ends)), 0, 0)
        )


def encode_rows(
    batches: Iterable[pa.RecordBatch], encoder: WorkerLocal, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Replace each row's `text` with its token `offset` within the task, `n_tokens` and `ids`."""
    encode, task_offset = encoder.get(), 0
    for batch in slice_by_bytes(batches):
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield (
            batch.drop_columns("text")
            .append_column("offset", pa.array(task_offset + offsets[:-1]))
            .append_column("n_tokens", pa.array(np.diff(offsets)))
            .append_column("ids", to_list_array(ids, offsets).cast(TOKEN_IDS_TYPE))
        )
        task_offset += len(ids)


def checksums(batches: Iterable[pa.ListArray]) -> Iterator[pa.Array]:
    """Compute the CRC-32 of each list of ids, encoded as little-endian unsigned 32-bit integers."""
    for ids in batches:
        values = ids.flatten().to_numpy().astype("<i4", copy=False)
        spans = pairwise(offsets_of(ids.value_lengths().to_numpy()))
        yield pa.array(
            [zlib.crc32(values[start:stop]) for start, stop in spans], pa.int64()
        )


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(tokenizer.model, BPE)
        and not (
            tokenizer.model.end_of_word_suffix
            or tokenizer.model.continuing_subword_prefix
        )
        and not tokenizer.model.ignore_merges
        and [t for t in tokenizer.get_vocab() if SEPARATOR_TOKEN in t]
        == [SEPARATOR_TOKEN]
        and all(
            re.fullmatch(r"<[A-Za-z0-9_|/]+>", token.content)
            and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
