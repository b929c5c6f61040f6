"""Vectorized word splitting and hashing for batches of texts, using NumPy.

A word is a run of bytes other than ASCII whitespace. Values for multiple texts are stored in one
flat array, where ``bounds[i]:bounds[i + 1]`` is the slice for text ``i``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
ROLLING_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Tokenized texts: the byte buffer, text offsets, word byte ranges and per-text word bounds."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into words. The input must not contain nulls."""
    # Pad with eight spaces to separate the texts and keep 8-byte reads of any word in bounds.
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), " " * 8, "")
    offsets, data = string_buffers(padded)
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def string_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-copy views of an Arrow string array's offset and data buffers."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return offsets, np.frombuffer(data, np.uint8, offsets[-1])


def hash_words(words: Words) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    uint64_view = np.ndarray(
        max(len(words.data) - 7, 0), "<u8", words.data, strides=(1,)
    )

    def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(ends - starts, 8)])

    sizes = words.ends - words.starts
    hashes = hash_chunks(words.starts, words.ends) + sizes.astype(np.uint64)
    word_idx, chunk_idx = enumerate_runs((sizes - 1) >> 3)
    tail_hashes = hash_chunks(
        words.starts[word_idx] + 8 * (chunk_idx + 1), words.ends[word_idx]
    )
    np.add.at(hashes, word_idx, mix64(tail_hashes + chunk_idx.astype(np.uint64)))
    return mix64(hashes)


class PhraseHasher:
    """Hashes any word n-gram in constant time, using polynomial prefix sums."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(word_hashes), base, np.uint64))

        self._sums = np.insert(np.cumsum(word_hashes * powers(ROLLING_BASE)), 0, 0)
        self._inverse_powers = powers(pow(ROLLING_BASE, -1, 1 << 64))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        sums = self._sums[starts + lengths] - self._sums[starts]
        return mix64(sums * self._inverse_powers[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, starting at 0."""
    return np.insert(np.cumsum(sizes, dtype=np.int64), 0, 0)


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and offset within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]
