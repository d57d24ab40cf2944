"""A compressed full-text index (FM-index) over one shard of passages, with batched search.

The index follows Ferragina and Manzini (2000). Matching statistics follow Ohlebusch, Gog and Kügel (2010).
"""

from __future__ import annotations

import numpy as np

from spendtrail.llm.batches import start_offsets


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self.words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self.ones_before = start_offsets(np.bitwise_count(self.words).astype(np.int64))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        low_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self.ones_before[word_index] + np.bitwise_count(
            self.words[word_index] & low_mask
        )


class WaveletTree:
    """A wavelet tree over the symbols ``0, 1, ...`` that uses about as many bits per symbol as the sequence's entropy.

    Splits are balanced by frequency rather than alphabet size, so frequent symbols have short paths. A node's id is the
    smallest symbol in its right subtree. Id 0 denotes a leaf, and the root is stored as the left child of 0.
    """

    def __init__(self, symbols: np.ndarray):
        self.smaller = np.append(0, np.cumsum(np.bincount(symbols)))
        alphabet_size = len(self.smaller) - 1
        self.offset = np.zeros(alphabet_size, np.int64)
        self.children = np.zeros(2 * alphabet_size, np.int64)
        low = np.array([0])
        high = np.array([alphabet_size])
        slot = np.array([0])
        levels = [np.zeros(0, bool)]
        while (is_internal := high - low > 1).any():
            sizes = self.smaller[high] - self.smaller[low]
            symbols = symbols[np.repeat(is_internal, sizes)]
            low = low[is_internal]
            high = high[is_internal]
            slot = slot[is_internal]
            sizes = sizes[is_internal]
            node = np.searchsorted(self.smaller, self.smaller[low] + sizes // 2).clip(
                low + 1, high - 1
            )
            self.children[slot], self.offset[node] = node, sum(
                map(len, levels)
            ) + start_offsets(sizes)
            goes_right = symbols >= np.repeat(node, sizes)
            levels.append(goes_right)
            symbols = np.append(symbols[~goes_right], symbols[goes_right])
            low = np.append(low, node)
            high = np.append(node, high)
            slot = np.append(2 * node, 2 * node + 1)
        self.bits = RankBitVector(np.concatenate(levels))
        self.ones_before = self.bits.rank(self.offset)

    def rank(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before each of its two ``bounds``."""
        ranks = bounds.copy()
        node = np.full(len(symbols), self.children[0])
        indices = np.arange(len(symbols))
        while len(active := np.flatnonzero(node)):
            indices = indices[active]
            node = node[active]
            symbols = symbols[active]
            bounds = bounds.take(active, axis=1)
            ones = self._ones(node, bounds)
            goes_right = symbols >= node
            bounds = np.where(goes_right, ones, bounds - ones)
            node = self.children[2 * node + goes_right]
            ranks[0][indices], ranks[1][indices] = bounds
        return ranks

    def has_smaller(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each symbol, check whether a smaller symbol occurs within its ``bounds``."""
        found = (symbols >= len(self.offset)) & (bounds[0] < bounds[1])
        node = np.full(len(symbols), self.children[0])
        indices = np.arange(len(symbols))
        while len(
            active := np.flatnonzero(
                (node > 0) & (bounds[0] < bounds[1]) & ~found[indices]
            )
        ):
            indices = indices[active]
            node = node[active]
            symbols = symbols[active]
            bounds = bounds.take(active, axis=1)
            ones = self._ones(node, bounds)
            goes_right = symbols >= node
            zeros = bounds - ones
            found[indices] = goes_right & (zeros[0] < zeros[1])
            bounds = np.where(goes_right, ones, zeros)
            node = self.children[2 * node + goes_right]
        return found

    def _ones(self, node: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self.bits.rank(self.offset[node] + bounds) - self.ones_before[node]


class FMIndex:
    """An FM-index built from concatenated passage symbols (1-based), passage sizes and document ranks (0-based).

    Neither the text nor its suffix array is retained. The Burrows-Wheeler transform and the document array are stored
    in wavelet trees, and the longest common prefix (LCP) array is used to shorten a match that cannot be extended.
    """

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray, doc_ranks: np.ndarray):
        text = np.insert(symbols, np.cumsum(sizes), 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self.documents = WaveletTree(np.repeat(doc_ranks, sizes + 1)[suffix_array])
        self.shared = np.pad(lcp, 1).astype(np.min_scalar_type(sizes.max()))
        self.wider_start = _previous_smaller(self.shared)
        self.wider_stop = self.size - _previous_smaller(self.shared[::-1])[::-1]

    def matching_statistics(
        self, symbols: np.ndarray, sizes: np.ndarray, doc_ranks: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match in an earlier document starting at each position of each passage.

        All passages are scanned right to left in lockstep. Backward search extends each match to the left. If no earlier
        document contains the extension, the match is shortened to its parent LCP interval and retried.
        """
        statistics = np.zeros(len(symbols), np.int64)
        starts = start_offsets(sizes)
        position = starts + sizes - 1
        length = np.zeros(len(sizes), np.int64)
        bounds = np.stack([length, length + self.size])
        while len(active := np.flatnonzero(position >= starts)):
            starts = starts[active]
            position = position[active]
            length = length[active]
            doc_ranks = doc_ranks[active]
            bounds = bounds.take(active, axis=1)
            symbol = symbols[position]
            next_bounds = self.transform.smaller[symbol] + self.transform.rank(
                symbol, bounds
            )
            matched = self.documents.has_smaller(doc_ranks, next_bounds)
            statistics[position[matched]] = length[matched] + 1
            position = position - (matched | (length == 0))
            parent_bounds, parent_lcp = self._widen(bounds)
            bounds = np.where(matched, next_bounds, parent_bounds)
            length = np.where(matched, length + 1, parent_lcp)
        return statistics

    def _widen(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        boundary = np.where(self.shared[bounds[0]] > self.shared[bounds[1]], *bounds)
        return (
            np.stack([self.wider_start[boundary], self.wider_stop[boundary]]),
            self.shared[boundary],
        )


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the LCP length between each suffix and the next.

    Each 0 is treated as a unique sentinel, so no common prefix extends past the end of a passage.
    """
    is_sentinel = text == 0
    rank = np.where(
        is_sentinel, np.cumsum(is_sentinel), text + is_sentinel.sum()
    ).astype(np.int32)
    ranks_by_level = []
    while True:
        rank_pairs = (rank.astype(np.int64) << 32) | np.roll(
            rank, -(1 << len(ranks_by_level))
        )
        ranks_by_level.append(rank)
        suffix_array = np.argsort(rank_pairs)
        is_new_rank = np.diff(rank_pairs[suffix_array], prepend=-1) != 0
        if is_new_rank.all():
            break
        rank = np.empty_like(rank)
        rank[suffix_array] = np.cumsum(is_new_rank)
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Find the index of each element's previous smaller value by pointer jumping. Zero values map to index 0."""
    previous = np.where(values > 0, np.arange(len(values)) - 1, 0).astype(np.int32)
    active = np.flatnonzero(values)
    while len(active := active[values[previous[active]] >= values[active]]):
        previous[active] = previous[previous[active]]
    return previous
