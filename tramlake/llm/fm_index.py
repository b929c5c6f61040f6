"""FM-index: a compressed full-text index over one shard's words, with vectorized batch search.

The index stores the Burrows-Wheeler transform of its texts in a wavelet tree (Ferragina and
Manzini, 2000). Matching statistics are computed by backward search, using the longest common prefix
(LCP) array to fall back to a shorter match (Ohlebusch, Gog and Kügel, 2010). A *span* is a
half-open suffix array interval; an array of spans has two rows, the starts and the ends.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tramlake.llm.words import sizes_to_offsets

END_OF_TEXT = 0


class BitVector:
    """Bit vector for rank queries, stored as 32-bit blocks with cumulative popcounts."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.append(bits, np.zeros(32 - len(bits) % 32, bool))
        blocks = np.packbits(padded, bitorder="little").view("<u4")
        self._blocks = (sizes_to_offsets(np.bitwise_count(blocks))[:-1] << 32) | blocks

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks = self._blocks.take(positions >> 5)
        return (blocks >> 32) + np.bitwise_count(blocks & ((1 << (positions & 31)) - 1))


class _Level(NamedTuple):
    """The internal nodes at one depth of a wavelet tree. A child index of -1 marks a leaf."""

    bits: BitVector
    offsets: np.ndarray
    ones_before: np.ndarray
    first_right_symbol: np.ndarray
    children: np.ndarray


class WaveletTree:
    """Wavelet tree over at least two distinct symbols, numbered consecutively from 0.

    Each node splits by cumulative frequency rather than at the alphabet midpoint. Frequent symbols
    are therefore near the root, and the number of bits per symbol is close to the entropy.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.smaller = sizes_to_offsets(np.bincount(symbols))
        self._levels: list[_Level] = []
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        while len(low):
            median_rank = (self.smaller[low] + self.smaller[high]) // 2
            pivot = np.searchsorted(self.smaller, median_rank).clip(low + 1, high - 1)
            sizes = self.smaller[high] - self.smaller[low]
            goes_right = symbols >= np.repeat(pivot.astype(symbols.dtype), sizes)
            bits = BitVector(goes_right)
            offsets = sizes_to_offsets(sizes)[:-1]

            low = np.concatenate([low, pivot])
            high = np.concatenate([pivot, high])
            is_internal = high - low > 1
            children = np.where(is_internal, np.cumsum(is_internal) - 1, -1)
            self._levels.append(
                _Level(bits, offsets, bits.rank(offsets), pivot, children)
            )
            symbols = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )
            symbols = symbols[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            low, high = low[is_internal], high[is_internal]

    def rank(self, symbols: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the start and before the end of its span."""
        ranks = np.empty_like(spans)
        query = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        for level in self._levels:
            ones = (
                level.bits.rank(spans + level.offsets[node]) - level.ones_before[node]
            )
            goes_right = symbols >= level.first_right_symbol[node]
            spans = np.where(goes_right, ones, spans - ones)
            node = level.children[node + goes_right * len(level.offsets)]
            if len(at_leaf := np.flatnonzero(node < 0)):
                ranks[:, query[at_leaf]] = spans[:, at_leaf]
                active = np.flatnonzero(node >= 0)
                query = query[active]
                node = node[active]
                symbols = symbols[active]
                spans = spans.take(active, 1)
            if not len(query):
                break
        return ranks


class RangeMinima:
    """Sparse table for range minimum queries over non-negative values."""

    def __init__(self, values: np.ndarray) -> None:
        shape = len(values).bit_length(), len(values)
        self._table = np.zeros(shape, np.min_scalar_type(values.max()))
        self._table[0] = values
        for level in range(1, len(self._table)):
            prev_row = self._table[level - 1]
            half = 1 << (level - 1)
            np.minimum(
                prev_row[:-half], prev_row[half:], out=self._table[level, :-half]
            )

    def minimum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range. Ranges must be non-empty."""
        level = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._table[level, starts], self._table[level, ends - (1 << level)]
        )

    def nearest_below(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Expand both bounds to the nearest value below ``limit``.

        The first and last values of the array must be 0.
        """
        for level in reversed(range(len(self._table))):
            minima, step = self._table[level], 1 << level
            left = left - step * (minima.take(left - step + 1, mode="clip") >= limit)
            right = right + step * (minima[right] >= limit)
        return np.stack([left, right])


class FMIndex:
    """FM-index over texts given as 64-bit words, text offsets and one owner per text."""

    def __init__(
        self, words: np.ndarray, offsets: np.ndarray, owners: np.ndarray
    ) -> None:
        encoded = pc.dictionary_encode(pa.array(words))
        self._vocabulary = encoded.dictionary
        symbols = np.insert(encoded.indices.to_numpy() + 1, offsets[1:], END_OF_TEXT)
        suffixes, self._common_prefixes = sort_suffixes(symbols)
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._prefix_minima = RangeMinima(self._common_prefixes)
        self._owners, owner_ranks = np.unique(owners, return_inverse=True)
        self._owner_minima = RangeMinima(
            np.repeat(owner_ranks, np.diff(offsets) + 1)[suffixes]
        )
        self._everything = np.array([[0], [len(symbols)]])

    def matching_statistics(
        self, words: np.ndarray, offsets: np.ndarray, owner_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each word of the query texts.

        A query only matches indexed texts whose owner is less than its entry in ``owner_limits``.
        Each iteration either extends a query's match one word to the left or shortens it.
        """
        symbols = (
            pc.index_in(pa.array(words), self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        match_lengths = np.zeros(len(words), np.int64)
        owner_rank_limits = np.searchsorted(self._owners, owner_limits)
        query = np.flatnonzero(np.diff(offsets))
        pos = offsets[query + 1] - 1
        length = np.zeros(len(query), np.int64)
        spans = self._everything.repeat(len(query), axis=1)
        while len(query):
            symbol = symbols[pos]
            extended = self._transform.smaller[symbol] + self._transform.rank(
                symbol, spans
            )
            in_vocabulary = symbol != END_OF_TEXT
            matched = in_vocabulary & (extended[0] < extended[1])
            min_owner_rank = self._owner_minima.minimum(*extended[:, matched])
            matched[matched] = min_owner_rank < owner_rank_limits[query[matched]]
            retry = in_vocabulary & ~matched & (length > 0)
            shortened = self._shorten(spans[:, retry])
            spans = np.where(matched, extended, self._everything)
            length = (length + 1) * matched
            spans[:, retry], length[retry] = shortened
            match_lengths[pos] = length
            pos = pos - ~retry
            active = np.flatnonzero(pos >= offsets[query])
            query = query[active]
            pos = pos[active]
            length = length[active]
            spans = spans.take(active, 1)
        return match_lengths

    def _shorten(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the span and length of each match's longest prefix that has more occurrences."""
        length = self._common_prefixes[spans].max(axis=0)
        parents = self._everything.repeat(len(length), axis=1)
        if (nonempty := length > 0).any():
            parents[:, nonempty] = self._prefix_minima.nearest_below(
                *spans[:, nonempty], length[nonempty]
            )
        return parents, length


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array (words shared with the previous suffix).

    The LCP array has an extra trailing 0. Uses prefix doubling, re-sorting only tied suffixes on
    each pass. End-of-text markers rank by position, so comparisons never cross a text boundary.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    keys = np.where(symbols == END_OF_TEXT, suffixes, symbols + size)
    ranks_by_pass = []
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        is_group_start = np.diff(keys[order], prepend=-1) != 0
        rank[suffixes[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        keys = (
            rank[suffixes[tied]] * size
            + rank[suffixes[tied] + (1 << len(ranks_by_pass))]
        )
        ranks_by_pass.append(rank.astype(np.int32))

    lcp = np.zeros(size - 1, np.int64)
    for power, ranks in reversed(list(enumerate(ranks_by_pass[:-1]))):
        lcp += (ranks[suffixes[:-1] + lcp] == ranks[suffixes[1:] + lcp]) << power
    return suffixes, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))
