"""Word segmentation lattices over a subword vocabulary, with forward-backward inference."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm.kernels.arrays import (
    slice_by_bytes,
    from_binary,
    offsets_of,
    run_offsets,
)
from tillsight.llm.kernels.words import ChunkCache, Chunks, split_at

# Maximum word length. Longer runs without whitespace are split into multiple words.
WORD_BYTES = 256

# Limits on the per-language scores held in memory at once, for lattice positions and for words.
CELLS = 2**18
WORD_SCORES = 2**22


def split_lowercase_words(texts: pa.Array) -> Chunks:
    """Lowercase the texts and split them before each space, full stop and comma."""
    data, offsets = from_binary(pc.utf8_lower(texts), np.uint8)
    data = np.insert(np.maximum(data, ord(" ")), offsets[:-1], ord(" "))
    starts = np.flatnonzero(
        (data == ord(" ")) | (data == ord(".")) | (data == ord(","))
    )
    lengths = np.diff(starts, append=len(data))
    long_runs = zip(starts[lengths > WORD_BYTES], lengths[lengths > WORD_BYTES])
    split_points = [
        starts,
        *(start + np.arange(0, length, WORD_BYTES) for start, length in long_runs),
    ]
    return split_at(
        data, offsets + np.arange(len(offsets)), np.concatenate(split_points)
    )


class PieceTrie:
    """An array-backed trie over a vocabulary of byte strings that includes every single byte."""

    def __init__(self, pieces: Sequence[bytes]):
        self.n_pieces = len(pieces)
        prefixes = {piece[:n] for piece in pieces for n in range(len(piece) + 1)}
        node_ids = {
            prefix: n
            for n, prefix in enumerate(sorted(prefixes, key=lambda s: (len(s), s)))
        }
        self._links = np.array(
            [
                256 * node_ids[prefix[:-1]] + prefix[-1] if prefix else -1
                for prefix in node_ids
            ]
        )
        self._piece = np.full(len(node_ids), -1)
        self._piece[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def occurrences(self, data: np.ndarray, word_end: np.ndarray) -> np.ndarray:
        """Find all pieces within each word and return three rows: starts, ends and piece ids."""
        start = np.arange(len(data))
        node = np.zeros(len(data), int)
        matches = []
        while len(start):
            length = len(matches) + 1
            link = 256 * node + data[start + length - 1]
            node = np.searchsorted(self._links, link).clip(max=len(self._links) - 1)
            is_prefix = self._links[node] == link
            is_piece = is_prefix & (self._piece[node] >= 0)
            matches.append(
                [start[is_piece], start[is_piece] + length, self._piece[node[is_piece]]]
            )
            can_extend = is_prefix & (start + length < word_end[start])
            start, node = start[can_extend], node[can_extend]
        return np.concatenate(matches, axis=1)


class Lattice:
    """A lattice for a batch of words, with a state per byte boundary and an arc per piece."""

    def __init__(self, words: pa.BinaryArray, trie: PieceTrie):
        data, offsets = from_binary(words, np.uint8)
        word_idx = np.repeat(np.arange(len(words)), np.diff(offsets))
        start, end, self.piece = trie.occurrences(data, offsets[1:][word_idx])
        self.word = word_idx[start]
        self._tail, self._head = start + self.word, end + self.word
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))

    def log_likelihoods(self, arc_scores: np.ndarray) -> np.ndarray:
        """Compute each word's log likelihood over all segmentations with the forward algorithm."""
        return self._sweep(arc_scores, self._tail, self._head, self._first)[self._last]

    def arc_posteriors(self, arc_scores: np.ndarray) -> np.ndarray:
        """Compute the posterior probability of each arc with the forward-backward algorithm."""
        forward = self._sweep(arc_scores, self._tail, self._head, self._first)
        backward = self._sweep(arc_scores, self._head, self._tail, self._last)
        log_joint = forward[self._tail] + arc_scores + backward[self._head]
        return np.exp(log_joint - forward[self._last][self.word])

    def _sweep(
        self,
        scores: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        origin: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp of the path scores from each word's `origin` to its states.

        All states at the same distance from their origin are updated in one vectorized step.
        """
        log_sums = np.zeros((self._last[-1] + 1, *scores.shape[1:]))
        distance = np.abs(target - origin[self.word])
        order = np.argsort(distance * len(log_sums) + target, kind="stable")
        for start, stop in pairwise(run_offsets(distance[order])):
            arcs = order[start:stop]
            group_starts = run_offsets(target[arcs])[:-1]
            path_scores = log_sums[source[arcs]] + scores[arcs]
            log_sums[target[arcs[group_starts]]] = np.logaddexp.reduceat(
                path_scores, group_starts
            )
        return log_sums


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count occurrences by `language` and `word` within each input batch."""
    keys = ["language", "word"]
    for rows in batches:
        partial_counts = []
        for batch in slice_by_bytes([rows]):
            words, offsets = split_lowercase_words(batch["text"])
            languages = np.repeat(batch["language"].to_numpy(), np.diff(offsets))
            grouped = pa.table([languages, words], keys).group_by(
                keys, use_threads=False
            )
            partial_counts.append(grouped.aggregate([([], "count_all")]))
        merged = pa.concat_tables(partial_counts).group_by(keys, use_threads=False)
        totals = merged.aggregate([("count_all", "sum")])
        yield from totals.rename_columns({"count_all_sum": "count"}).to_batches()


def expected_counts(
    batches: Iterable[pa.RecordBatch], trie: PieceTrie, log_probs: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute expected piece counts per language from word counts.

    Each `cell` is a flat index into the piece-by-language matrix.
    """
    totals = np.zeros(log_probs.size)
    for batch in batches:
        for batch_slice in _batch_slices(batch["word"], CELLS // 4):
            words = batch[batch_slice]
            lattice = Lattice(words["word"], trie)
            cells = (
                lattice.piece * log_probs.shape[1]
                + words["language"].to_numpy()[lattice.word]
            )
            posteriors = lattice.arc_posteriors(log_probs.ravel()[cells])
            np.add.at(
                totals, cells, posteriors * words["count"].to_numpy()[lattice.word]
            )
    nonzero_cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": nonzero_cells, "count": totals[nonzero_cells]})


def word_scores(trie: PieceTrie, log_probs: np.ndarray) -> ChunkCache:
    """Build a cached scorer that returns each word's log likelihood in every language."""
    n_languages = log_probs.shape[1]

    def score_words(words: pa.BinaryArray) -> pa.FixedSizeListArray:
        scores = np.empty((len(words), n_languages), np.float32)
        for batch_slice in _batch_slices(words, CELLS // max(n_languages, 4)):
            lattice = Lattice(words[batch_slice], trie)
            scores[batch_slice] = lattice.log_likelihoods(log_probs[lattice.piece])
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), n_languages)

    return ChunkCache(score_words)


def best_languages(
    batches: Iterable[pa.Array], scorer: PerWorker, log_priors: np.ndarray
) -> Iterator[pa.StructArray]:
    """Yield the index of each text's most likely `language`, with its posterior as the `score`."""
    n_languages = len(log_priors)
    cache = scorer.get()
    batch_size = WORD_SCORES // n_languages
    for texts in slice_by_bytes(batches):
        words, offsets = split_lowercase_words(texts)
        text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
        log_joint = np.tile(log_priors, (len(texts), 1))
        for start in range(0, len(words), batch_size):
            scores = (
                cache(words[start : start + batch_size])
                .values.to_numpy()
                .reshape(-1, n_languages)
            )
            group_starts = run_offsets(text_idx[start : start + batch_size])[:-1]
            log_joint[text_idx[start + group_starts]] += np.add.reduceat(
                scores, group_starts, dtype=float
            )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        yield pa.StructArray.from_arrays(
            [log_joint.argmax(axis=1), posterior], ["language", "score"]
        )


def _batch_slices(words: pa.BinaryArray, n_bytes: int) -> Iterator[slice]:
    slice_ids = offsets_of(pc.binary_length(words).to_numpy())[:-1] // n_bytes
    return (slice(start, stop) for start, stop in pairwise(run_offsets(slice_ids)))
