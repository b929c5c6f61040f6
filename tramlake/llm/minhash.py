"""Word shingling, MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tramlake.llm.words import (
    PhraseHasher,
    sizes_to_offsets,
    enumerate_runs,
    hash_words,
    mix64,
    split_words,
)

# False negative rate of the signature comparison for a pair exactly at the similarity threshold.
SIGNATURE_MISS_PROBABILITY = 1e-7


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least
    ``min_percent``. A shingle is ``shingle_words`` consecutive ASCII-lowercased words; a shorter
    text is a single shingle. With the default ``bands`` and ``band_size``, the probability that a
    pair shares no band is 1 in 300,000 at exactly 80% similarity and 1 in 100 million at 85%. A
    lower threshold needs more or smaller bands.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_size: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_size) < 1:
            raise ValueError("shingle_words, bands and band_size must be positive")
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")

    @property
    def size(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> int:
        """A high-probability lower bound on matching signature values between near duplicates."""
        threshold = self.min_percent / 100
        cumulative_prob = 0.0
        for n_matches in range(self.size):
            n_combinations = math.comb(self.size, n_matches)
            cumulative_prob += (
                n_combinations
                * threshold**n_matches
                * (1 - threshold) ** (self.size - n_matches)
            )
            if cumulative_prob > SIGNATURE_MISS_PROBABILITY:
                return n_matches
        return self.size

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets."""
        words = split_words(pc.ascii_lower(texts))
        n_words = np.diff(words.bounds)
        width = np.clip(n_words, 1, self.shingle_words)
        text_index, position = enumerate_runs(n_words - width + 1)
        shingles = PhraseHasher(hash_words(words))(
            words.bounds[text_index] + position, width[text_index]
        )
        for start, end in pairwise(sizes_to_offsets(n_words - width + 1).tolist()):
            shingles[start:end].sort()
        is_new = (position == 0) | (shingles != np.roll(shingles, 1))
        return shingles[is_new], np.searchsorted(
            text_index[is_new], np.arange(len(texts) + 1)
        )

    def sign(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's shingle count, shingle set hash (two 64-bit halves) and signature.

        The hash functions are ``a * x + b`` modulo 2 ** 32 with random odd ``a``, a universal
        family. MinHash values are only compared for equality, so they are reduced to 16 bits.
        """
        shingles, offsets = self.shingle_sets(texts)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        set_hashes = np.zeros((2, len(texts)), np.uint64)
        set_hashes[:, non_empty] = [
            np.add.reduceat(x, starts) for x in (shingles, mix64(shingles))
        ]

        hash_params = np.random.default_rng(self.seed).integers(
            0, 2**32, (self.size, 2), np.uint32
        )
        min_hashes = np.zeros((self.size, len(texts)), np.uint32)
        keys = shingles.astype(np.uint32)
        hashed = np.empty_like(keys)
        for row, (multiplier, increment) in zip(min_hashes, hash_params, strict=True):
            np.add(np.multiply(keys, multiplier | 1, out=hashed), increment, out=hashed)
            row[non_empty] = np.minimum.reduceat(hashed, starts)
        signatures = (min_hashes ^ (min_hashes >> 16)).astype(np.int16).T
        return np.diff(offsets), set_hashes.view(np.int64), signatures

    def are_similar(self, left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
        """Return whether the exact Jaccard similarity of each text pair meets the threshold."""
        (left, left_offsets), (right, right_offsets) = map(
            self.shingle_sets, (left_texts, right_texts)
        )
        pairs = zip(
            np.split(left, left_offsets[1:-1]), np.split(right, right_offsets[1:-1])
        )
        intersection_size = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        union_size = np.diff(left_offsets) + np.diff(right_offsets) - intersection_size
        return (intersection_size > 0) & (
            100 * intersection_size >= self.min_percent * union_size
        )
