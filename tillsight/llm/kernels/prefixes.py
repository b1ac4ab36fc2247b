"""Count the BPE tokens in every prefix of a text using dynamic programming (DP).

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text. Of the tokens that end at a given position, exactly one can therefore follow the
last token of the preceding prefix, and the count at that position is that prefix's count plus one.
"""

from __future__ import annotations

import json
import marshal
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from tillsight.llm.kernels.arrays import to_list_array, slice_by_bytes, offsets_of
from tillsight.llm.kernels.words import (
    ChunkCache,
    WorkerLocal,
    decode_chunks,
    split_into_words,
)

CACHE_ENTRIES = 2**16
MAX_STEPS = 2**20
NO_MODEL = {"type": "BPE", "vocab": {}, "merges": []}
FIRST_ACCENT = "\u0300"

# The pre-tokenizer regex needs up to three characters to determine a piece's type, as in "'ll".
LOOKAHEAD_CHARS = 3

# A DP cell holds the token count if the piece ends at this position, and the partial tokens, each
# as (symbols so far, previous token, count up to the previous token).
Cell = tuple[int, tuple[tuple[str, str | None, int], ...]]
EMPTY_PIECE: Cell = (0, (("", None, 0),))

# Later counts depend only on this state: (count so far, current piece's prefix, its DP cell).
State = tuple[int, str, Cell]
INITIAL_STATE: State = (0, "", EMPTY_PIECE)


class PieceTable:
    """The DP recurrence for one piece (pre-token), whose last token has an end-of-word suffix."""

    def __init__(self, model: dict):
        self._word_end = model["end_of_word_suffix"]
        self._tokens = set(model["vocab"])
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        self._rank = {pair: rank for rank, pair in enumerate(merges)}
        self._origin = {
            "".join(pair): (rank, *pair) for pair, rank in self._rank.items()
        }
        stems = {token.removesuffix(self._word_end) for token in self._tokens}
        self._starts = {stem[:n] for stem in stems for n in range(1, len(stem) + 1)}
        self._can_follow = lru_cache(CACHE_ENTRIES)(self._stay_apart)

    def extend(self, cell: Cell, symbol: str) -> Cell:
        """Return the DP cell after appending one symbol to the piece."""
        partial_tokens, next_partial, total = [], None, 0
        for symbols, prev_token, count in cell[1]:
            symbols += symbol
            if symbols not in self._starts:
                continue
            partial_tokens.append((symbols, prev_token, count))
            if (
                not next_partial
                and symbols in self._tokens
                and self._can_follow(prev_token, symbols)
            ):
                next_partial = ("", symbols, count + 1)
            if not total and (final_token := symbols + self._word_end) in self._tokens:
                total = count + 1 if self._can_follow(prev_token, final_token) else 0
        return total, (*partial_tokens, next_partial)

    def _stay_apart(self, left: str | None, right: str) -> bool:
        """Return whether BPE leaves two adjacent tokens unmerged.

        Undoes the merges of both tokens in reverse order, checking for a merge across the boundary.
        """
        rank_limit, unmerged = math.inf, (-1, None, None)
        while left is not None:
            if self._rank.get((left, right), math.inf) < rank_limit:
                return False
            left_rank, _, left_end = self._origin.get(left, unmerged)
            right_rank, right_start, _ = self._origin.get(right, unmerged)
            if right_start is None or left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            else:
                rank_limit, right = right_rank + 1, right_start
        return True


class PrefixCounter:
    """Counts prefix tokens for whole words, using the tokenizer's normalizer and pre-tokenizer.

    States hold relative counts, so many prefixes share a state and most transitions hit the cache.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._table = PieceTable(config["model"])
        tokenizer = Tokenizer.from_str(json.dumps(config | {"model": NO_MODEL}))
        self._normalize = lru_cache(2**12)(tokenizer.normalizer.normalize_str)
        self._split = lru_cache(CACHE_ENTRIES)(tokenizer.pre_tokenizer.pre_tokenize_str)
        added_tokens = [
            re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()
        ]
        self._around_specials = re.compile(
            f"({'|'.join(added_tokens) or '(?!)'})"
        ).split
        self._graphemes = regex.compile(r"\X").findall
        self._forget()

    def __call__(self, word: str) -> list[int]:
        """Return the token count delta per character. A complete special token counts as one."""
        parts = self._around_specials(word)
        if len(parts) == 1:
            return self._changes(word)
        deltas = []
        for plain, special in zip(parts[::2], parts[1::2]):
            deltas += self._changes(plain + special)
            deltas[-1] += 1 - sum(deltas[-len(special) :])
        return deltas + self._changes(parts[-1])

    def _changes(self, text: str) -> list[int]:
        state = self._start
        transitions = self._steps
        deltas = []
        for grapheme in (
            text if max(text, default="") < FIRST_ACCENT else self._graphemes(text)
        ):
            state, grapheme_deltas = transitions[grapheme].get(state) or self._learn(
                state, grapheme
            )
            deltas += grapheme_deltas
        if self._n_steps > MAX_STEPS:
            self._forget()
        return deltas

    def _learn(self, state: bytes, grapheme: str) -> tuple[bytes, tuple[int, ...]]:
        """Compute and cache a state transition. States are serialized to bytes to save memory."""
        next_state, deltas = self._with_grapheme(marshal.loads(state), grapheme)
        transition = _serialize_state(next_state), self._shared.setdefault(
            deltas, deltas
        )
        transition = self._steps[grapheme][state] = self._shared.setdefault(
            transition, transition
        )
        self._n_steps += 1
        return transition

    def _forget(self) -> None:
        self._start, self._n_steps = _serialize_state(INITIAL_STATE), 0
        self._steps, self._shared = defaultdict(dict), {}

    def _with_grapheme(
        self, prev_state: State, grapheme: str
    ) -> tuple[State, tuple[int, ...]]:
        """Return the state after a grapheme and the token count delta of each of its characters.

        A combining mark can change the preceding character, but nothing outside its grapheme.
        """
        state = prev_state
        processed = ""
        base_count = 0
        totals = [prev_state[0]]
        for length in range(1, len(grapheme) + 1):
            normalized = self._normalize(grapheme[:length])
            if not normalized.startswith(processed):
                state, processed, base_count = prev_state, "", 0
            for character in normalized[len(processed) :]:
                count_offset, state = self._with_character(state, character)
                base_count += count_offset
            processed = normalized
            totals.append(base_count + state[0])
        return state, tuple(
            current - previous for previous, current in pairwise(totals)
        )

    def _with_character(self, state: State, character: str) -> tuple[int, State]:
        """Return the offset subtracted from the counts to keep them relative, and the next state."""
        (total, prefix, cell), char_pieces = state, self._split(character)
        if not char_pieces:
            return total, INITIAL_STATE
        count_offset, prefix = 0, prefix + character
        if len(prefix) > LOOKAHEAD_CHARS:
            if len(self._split(prefix)) == 1:
                total, partial_tokens = reduce(
                    self._table.extend, char_pieces[0][0], cell
                )
                cell = 0, tuple(
                    (symbols, prev_token, n - total)
                    for symbols, prev_token, n in partial_tokens
                )
                return total, (0, character * LOOKAHEAD_CHARS, cell)
            count_offset, prefix = total, character
        pieces = self._split(prefix)
        cells = [
            reduce(self._table.extend, symbols, EMPTY_PIECE) for symbols, _ in pieces
        ]
        if len(prefix) == LOOKAHEAD_CHARS and len(pieces) > 1:
            _, (_, first_end) = pieces[0]
            count_offset = cells.pop(0)[0]
            prefix = prefix[first_end:]
        return count_offset, (sum(count for count, _ in cells), prefix, cells[-1])


def word_tables(definition: str) -> ChunkCache:
    """Build a cached `PrefixCounter` for a tokenizer, operating on Arrow arrays of words."""
    counter = PrefixCounter(definition)

    def compute_deltas(words: pa.BinaryArray) -> pa.ListArray:
        texts = decode_chunks(words)
        deltas = np.fromiter(chain.from_iterable(map(counter, texts)), np.int16)
        return to_list_array(deltas, offsets_of(list(map(len, texts))))

    return ChunkCache(compute_deltas)


def count_prefixes(
    batches: Iterable[pa.Array], tables: WorkerLocal
) -> Iterator[pa.ListArray]:
    """Yield the token count of every prefix of each text."""
    for texts in slice_by_bytes(batches):
        deltas, offsets = tables.get().joined(*split_into_words(texts))
        counts = np.empty(len(deltas), np.int32)
        for start, stop in pairwise(offsets):
            np.cumsum(deltas[start:stop], out=counts[start:stop])
        yield to_list_array(counts, offsets)


def _serialize_state(state: State) -> bytes:
    """Serialize a state for use as a cache key.

    Marshal version 2 has no back references, so equal states produce identical bytes.
    """
    return marshal.dumps(state, 2)
