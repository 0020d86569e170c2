"""Suffix array over one shard of word IDs, with vectorized batch search."""

import numpy as np

from dwellmap.llm.arrays import run_starts

# In a shard, SEPARATOR delimits documents and replaces words that appear in no query.
# Queries are terminated by END.
SEPARATOR = 0
END = -1

_COMPARISON_BATCH_SIZE = 1 << 20


class SuffixArray:
    """Sorted suffixes of ``words``, which must end with a separator.

    Matches cannot span a separator, so each suffix is sorted only up to its first separator.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.order = _sorted_suffixes(words)

    def longest_matches(
        self, queries: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the length of each query's longest prefix that occurs in the shard."""
        _, lcp_low, lcp_high = self._bisect(queries, starts, lengths, after_equal=False)
        return np.maximum(lcp_low, lcp_high)

    def occurrences(
        self, queries: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each query, the range of ``order`` whose suffixes start with it."""
        return (
            self._bisect(queries, starts, lengths, after_equal=False)[0],
            self._bisect(queries, starts, lengths, after_equal=True)[0],
        )

    def _bisect(
        self,
        queries: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        after_equal: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a binary search for each ``queries[start:start + length]``.

        Returns the insertion points and the longest common prefix (LCP) lengths with the lower and
        upper neighbours. The prefix a query shares with both search bounds is not compared again.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        lcp_low = np.zeros_like(starts)
        lcp_high = np.zeros_like(starts)
        while len(rows := np.flatnonzero(low < high)):
            mid = (low[rows] + high[rows]) // 2
            query_starts = starts[rows]
            suffix_starts = self.order[mid]
            known_lcp = np.minimum(lcp_low[rows], lcp_high[rows])
            lcp = self._shared(
                queries, query_starts, suffix_starts, known_lcp, lengths[rows]
            )
            is_greater = queries[query_starts + lcp] > self.words[suffix_starts + lcp]
            go_right = np.where(lcp == lengths[rows], after_equal, is_greater)
            low[rows[go_right]], lcp_low[rows[go_right]] = (
                mid[go_right] + 1,
                lcp[go_right],
            )
            high[rows[~go_right]], lcp_high[rows[~go_right]] = (
                mid[~go_right],
                lcp[~go_right],
            )
        return low, lcp_low, lcp_high

    def _shared(
        self,
        queries: np.ndarray,
        query_starts: np.ndarray,
        suffix_starts: np.ndarray,
        known_lcp: np.ndarray,
        max_lcp: np.ndarray,
    ) -> np.ndarray:
        """Return common prefix lengths, capped at ``max_lcp``, comparing in doubling strides."""
        lcp, stride = known_lcp.copy(), 1
        rows = np.flatnonzero(
            queries[query_starts + known_lcp] == self.words[suffix_starts + known_lcp]
        )
        while len(rows):
            stride = max(1, min(2 * stride, _COMPARISON_BATCH_SIZE // len(rows)))
            offsets = lcp[rows, None] + np.arange(stride)
            query_words = queries.take(query_starts[rows, None] + offsets, mode="clip")
            mismatches = query_words != self.words.take(
                suffix_starts[rows, None] + offsets, mode="clip"
            )
            has_mismatch = mismatches.any(axis=1)
            lcp[rows] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
            rows = rows[~has_mismatch & (lcp[rows] < max_lcp[rows])]
        return np.minimum(lcp, max_lcp)


def _sorted_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only the groups that are still tied."""
    order = np.flatnonzero(words != SEPARATOR)
    # Separators get unique ranks below all words, so reaching one always breaks a tie.
    size = len(words)
    ranks = np.arange(size)
    tied = np.arange(len(order))
    keys = words[order]
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        is_group_start = run_starts(keys[key_order])
        ranks[order[tied]] = size + np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        positions = order[tied]
        keys = ranks[positions] * (2 * size) + ranks[positions + prefix_length]
        prefix_length *= 2
    return order
