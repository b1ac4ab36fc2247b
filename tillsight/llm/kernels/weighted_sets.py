"""Build, sample and compare sets of TF-IDF weighted shingles.

A shingle unique to one text contributes to every union and to no intersection. All such shingles of
a text are therefore merged into one element, which keeps weighted Jaccard similarities exact.

Each set is sampled and compared under two weighting schemes: TF-IDF and uniform. Uniform weighting
assigns 1 to each distinct shingle, so it is independent of how many duplicates the text has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillsight.llm.kernels.arrays import (
    to_binary_array,
    to_list_array,
    from_binary,
    offsets_of,
    ranges,
    unpack_columns,
)
from tillsight.llm.kernels.hashing import MIX_STEP, mixed, window_hashes
from tillsight.llm.kernels.shingles import POSTING_DTYPES

FLOAT_TOLERANCE = 1e-9
SAMPLING_ROWS = 256


@dataclass(frozen=True)
class CorpusStats:
    """Corpus statistics needed by every task: the text count and the common shingles."""

    n_texts: int
    common: np.ndarray
    common_df: np.ndarray

    def idf(self, doc_freq: np.ndarray | int) -> np.ndarray:
        """Return the smoothed inverse document frequency, which is 1 for a shingle in every text."""
        return 1 + np.log((1 + self.n_texts) / (1 + doc_freq))


def build_weighted_sets(
    profiles: pa.Table,
    shared_postings: pa.Table,
    corpus_stats: CorpusStats,
    threshold: float,
    n_bands: int,
    band_rows: int,
) -> pa.Table:
    """Build the set and LSH band hashes of each text with enough shared weight to have a match.

    `is_loner` is set for a band if, under that band's weighting scheme, the text has too much
    unique weight to match another text with the flag set.
    """
    keys, first_row = np.unique(profiles["key"].to_numpy(), return_index=True)
    profiles = profiles.take(first_row)
    text_idx, shingle, tf, doc_freq = _shared_shingles(
        keys, profiles, shared_postings, corpus_stats
    )
    size = profiles["size"].to_numpy()
    n_distinct = profiles["n_distinct"].to_numpy()
    n_shared = np.bincount(text_idx, minlength=len(keys))
    scheme_weights = tf * corpus_stats.idf(doc_freq), np.ones(len(tf), np.int8)
    shared_weight = np.column_stack(
        [np.bincount(text_idx, values, len(keys)) for values in scheme_weights]
    )
    unique_tf = size - np.bincount(text_idx, tf, len(keys))
    unique_weight = np.column_stack(
        [unique_tf * corpus_stats.idf(1), n_distinct - n_shared]
    )
    total = unique_weight + shared_weight

    min_similarity = threshold - FLOAT_TOLERANCE
    sampled = shared_weight >= min_similarity * total
    has_high_unique_weight = shared_weight < min_similarity * (total + unique_weight)
    starts = offsets_of(n_shared)
    bands = np.empty((sampled.sum(), n_bands), np.int64)
    for row, (i, scheme) in enumerate(np.argwhere(sampled)):
        entries = slice(starts[i], starts[i + 1])
        # Salt the elements by weighting scheme so the two schemes never share a band.
        elements = np.append(shingle[entries], keys[i]) ^ scheme
        weights = np.append(scheme_weights[scheme][entries], unique_weight[i, scheme])
        samples = weighted_samples(
            elements[weights > 0], weights[weights > 0], n_bands * band_rows
        )
        bands[row] = window_hashes(samples, band_rows)[::band_rows]

    eligible = sampled.any(axis=1)
    shingle_mask = eligible[text_idx]
    offsets = offsets_of(n_shared[eligible])
    band_offsets = n_bands * offsets_of(sampled.sum(axis=1)[eligible])
    return pa.table(
        {
            "key": keys[eligible],
            "rarity": (total[:, 0] / size)[eligible],
            "is_loner": to_list_array(
                np.repeat(has_high_unique_weight[sampled], n_bands), band_offsets
            ),
            "bands": to_list_array(bands.ravel(), band_offsets),
            "total": total[eligible, 0],
            "n_distinct": n_distinct[eligible],
            "shingles": to_binary_array(shingle[shingle_mask], offsets),
            "weights": to_binary_array(scheme_weights[0][shingle_mask], offsets),
        }
    )


def weighted_samples(
    elements: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return sample hashes using improved consistent weighted sampling (Ioffe, ICDM 2010).

    Two sets agree on a sample with a probability equal to their weighted Jaccard similarity. Random
    numbers are derived by hashing the element and sample index, so no lookup table is stored.
    """
    sample_idx = np.arange(n_samples)
    seeds = np.arange(1, n_samples + 1, dtype=np.uint64) * np.uint64(MIX_STEP)
    min_log_a = np.full(n_samples, np.inf, np.float32)
    samples = np.zeros(n_samples, np.uint64)
    for start in range(0, len(elements), SAMPLING_ROWS):
        rows = slice(start, start + SAMPLING_ROWS)
        bits = mixed(elements[rows, None].view(np.uint64) + seeds)
        r, c = (
            -np.log(_bits_to_uniform(bits, n) * _bits_to_uniform(bits, n + 1))
            for n in (0, 2)
        )
        beta = _bits_to_uniform(bits * np.uint64(MIX_STEP), 3)
        t = np.floor(np.log(weights[rows, None]).astype(np.float32) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        best = log_a.argmin(axis=0), sample_idx
        improved = log_a[best] < min_log_a
        min_log_a[improved] = log_a[best][improved]
        samples[improved] = (bits[best] + t[best].astype(np.int64).view(np.uint64))[
            improved
        ]
    return samples.view(np.int64)


def find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return edges between the labels of similar query (`asks`) and candidate (`answers`) texts.

    Texts that are already connected are not compared, so a tile yields at most a spanning forest.
    """
    shingles, offsets = from_binary(tile["shingles"], np.int64)
    _, shingle_ids = np.unique(shingles, return_inverse=True)
    labels = tile["label"].to_numpy().copy()
    edges = []
    tf_idf, _ = from_binary(tile["weights"], np.float64)
    for weights, total_col in (np.ones(len(shingles)), "n_distinct"), (tf_idf, "total"):
        edges += _link_similar_texts(
            tile,
            labels,
            shingle_ids,
            offsets,
            weights,
            tile[total_col].to_numpy(),
            threshold,
        )
    return pa.table([*np.array(edges, np.int64).reshape(-1, 2).T], ["a", "b"])


def _link_similar_texts(
    tile: pa.Table,
    labels: np.ndarray,
    shingle_ids: np.ndarray,
    offsets: np.ndarray,
    weights: np.ndarray,
    total: np.ndarray,
    threshold: float,
) -> list[tuple[int, int]]:
    """Return the edges for one weighting scheme, merging connected texts' `labels` in place."""
    lengths = np.diff(offsets)
    is_candidate = tile["answers"].to_numpy().copy()
    shared_weight = np.add.reduceat(weights, offsets[:-1])

    def filter_similar(
        overlap: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlap
            >= (threshold - FLOAT_TOLERANCE)
            * (total[query] + total[candidates] - overlap)
        ]

    edges = []
    query_weights = np.zeros(shingle_ids.max() + 1)
    for query in np.flatnonzero(tile["asks"]):
        is_candidate[query] = False
        candidates = np.flatnonzero(is_candidate & (labels != labels[query]))
        candidates = filter_similar(
            np.minimum(shared_weight[query], shared_weight[candidates]),
            query,
            candidates,
        )
        query_entries = slice(offsets[query], offsets[query + 1])
        query_weights[shingle_ids[query_entries]] = weights[query_entries]
        entries = ranges(offsets[candidates], lengths[candidates])
        min_weights = np.minimum(query_weights[shingle_ids[entries]], weights[entries])
        query_weights[shingle_ids[query_entries]] = 0
        overlap = np.add.reduceat(min_weights, offsets_of(lengths[candidates])[:-1])
        for matched_label in np.unique(
            labels[filter_similar(overlap, query, candidates)]
        ):
            edges.append((labels[query], matched_label))
            labels[labels == matched_label] = labels[query]
    return edges


def _shared_shingles(
    keys: np.ndarray,
    profiles: pa.Table,
    shared_postings: pa.Table,
    corpus_stats: CorpusStats,
) -> list[np.ndarray]:
    """Return text index, hash, TF and DF arrays for all shared shingles, including common ones."""
    key, *posting_cols = unpack_columns(shared_postings, **POSTING_DTYPES, df=np.int32)
    common_lists = profiles["common"].combine_chunks()
    common_idx = common_lists.flatten().to_numpy()
    common_cols = (
        common_lists.value_parent_indices().to_numpy(),
        corpus_stats.common[common_idx],
        profiles["common_tf"].combine_chunks().flatten().to_numpy(),
        corpus_stats.common_df[common_idx],
    )
    text_idx, shingle, tf, doc_freq = map(
        np.concatenate, zip((np.searchsorted(keys, key), *posting_cols), common_cols)
    )
    order = np.lexsort((shingle, text_idx))
    return [
        values[order[doc_freq[order] > 1]]
        for values in (text_idx, shingle, tf, doc_freq)
    ]


def _bits_to_uniform(bits: np.ndarray, lane: int) -> np.ndarray:
    return (bits.view("<u2")[:, lane::4].astype(np.float32) + 0.5) * 2.0**-16
