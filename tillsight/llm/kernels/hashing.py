"""Convert texts to sequences of 64-bit word hashes, ignoring case, punctuation and whitespace."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm.kernels.arrays import from_binary, offsets_of, ranges

HASH_BASE = 0x2545F4914F6CDD1D

# The increment, shifts and multipliers of the SplitMix64 generator.
MIX_STEP = 0x9E3779B97F4A7C15
MIX_STAGES = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))

WIDE_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
UNSPACED_SCRIPT = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
IS_WORD_BYTE = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and per-text offsets.

    A word is a run of letters and digits; in scripts without spaces, it is a single character.
    """
    normalized = [
        unicodedata.normalize("NFKC", text).casefold() + " "
        for text in texts.to_pylist()
    ]
    spaced = pc.replace_substring_regex(
        pa.array(normalized, pa.string()), WIDE_SEPARATOR, " "
    )
    spaced = pc.replace_substring_regex(spaced, UNSPACED_SCRIPT, r" \0 ")
    data, offsets = from_binary(spaced, np.uint8)
    padded = data.tobytes() + bytes(8)
    bounds = np.flatnonzero(
        np.diff(np.frombuffer(padded.translate(IS_WORD_BYTE), bool), prepend=False)
    )
    starts = bounds[::2].copy()
    lengths = bounds[1::2] - bounds[::2]

    # Hash words in 8-byte lanes. Most words fit in a single lane.
    lane_view = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes = mixed(_keep_leading_bytes(lane_view[starts], lengths))
    long_words = np.flatnonzero(lengths > 8)
    n_extra_lanes = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_lanes)
    lane_offset = 8 * ranges(np.ones_like(long_words), n_extra_lanes)
    lanes = _keep_leading_bytes(
        lane_view[starts[word_idx] + lane_offset], lengths[word_idx] - lane_offset
    )
    lanes = mixed(lanes + lane_offset.view(np.uint64) * np.uint64(MIX_STEP))
    hashes[long_words] += np.add.reduceat(lanes, offsets_of(n_extra_lanes)[:-1])
    return hashes.view(np.int64), np.searchsorted(starts, offsets)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash of each sliding window of `width` hashes, by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(1, width):
        windows *= HASH_BASE
        windows += hashes[offset : offset + n_windows]
    return windows


def mixed(bits: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers in place."""
    for shift, multiplier in MIX_STAGES:
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    bits ^= bits >> np.uint64(31)
    return bits


def _keep_leading_bytes(lanes: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    return lanes << (8 * np.maximum(8 - n_bytes, 0)).view(np.uint64)
