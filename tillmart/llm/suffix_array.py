"""A suffix array over the words of one shard of training texts."""

import numpy as np

from tillmart.llm import arrays
from tillmart.llm.words import Words

NO_WORD = -1

MATCH_DTYPE = np.dtype(
    [(name, np.int64) for name in ("text", "start", "length", "item", "item_start")]
)


class SuffixArray:
    """All suffixes of a shard in sorted order. Each text ends with a unique sentinel token."""

    def __init__(self, words: Words) -> None:
        text_ids = np.arange(len(words.bounds) - 1)
        self._vocabulary = words.distinct
        self._text_starts = words.bounds[:-1] + text_ids
        self._tokens = np.insert(
            words.codes, words.bounds[1:], len(words.distinct) + text_ids
        )
        self._order = sort_suffixes(self._tokens)

    def longest_matches(self, items: Words, min_words: int) -> np.ndarray:
        """Return all maximal matches with ``items``, sorted by text and start offset.

        Each is a :data:`MATCH_DTYPE` record spanning at least ``min_words`` words, or the entire
        item if the item is shorter.
        """
        item_lengths = items.counts()
        codes = items.distinct.index_in(self._vocabulary)[items.codes]
        query_tokens = np.insert(codes, items.bounds[1:], NO_WORD)
        item_starts = items.bounds[:-1] + np.arange(len(item_lengths))
        min_lengths = np.minimum(item_lengths, min_words)
        suffix_counts = np.where(item_lengths > 0, item_lengths - min_lengths + 1, 0)
        suffixes = arrays.concat_ranges(item_starts, suffix_counts)
        prefix_lengths = np.repeat(min_lengths, suffix_counts)
        low, high = self._search(query_tokens, suffixes, prefix_lengths)

        # A match produces a hit for each of its suffixes. Keep only the first and last hit, so a
        # word repeated in both texts does not exhaust memory with every pair of positions.
        first_hits = [np.empty((2, 0), np.int64)]
        last_hits = [np.empty((2, 0), np.int64)]
        for hit in np.flatnonzero(low < high):
            suffix = suffixes[hit]
            length = prefix_lengths[hit]
            positions = self._order[low[hit] : high[hit]]
            starts = positions[self._tokens[positions - 1] != query_tokens[suffix - 1]]
            ends = positions[
                self._tokens[positions + length] != query_tokens[suffix + length]
            ]
            first_hits.append(np.stack([starts, starts - suffix]))
            last_hits.append(np.stack([ends + length, ends - suffix]))
        # Matches with the same shift between texts cannot overlap, so sorted starts and ends align.
        (start, shift), (end, _) = (
            _sorted_columns(np.hstack(hits)) for hits in (first_hits, last_hits)
        )

        matches = np.empty(len(start), MATCH_DTYPE)
        matches["text"], matches["start"] = _to_local_offsets(start, self._text_starts)
        matches["item"], matches["item_start"] = _to_local_offsets(
            start - shift, item_starts
        )
        matches["length"] = end - start
        return matches[np.argsort(start, kind="stable")]

    def _search(
        self, query_tokens: np.ndarray, suffixes: np.ndarray, prefix_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the array range matching each query suffix's prefix, narrowing it word by word."""
        low = np.zeros(len(suffixes), np.int64)
        high = np.full(len(suffixes), len(self._order))
        for depth in range(prefix_lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < prefix_lengths))
            targets = query_tokens[suffixes[active] + depth]
            low[active] = self._first_from(targets, depth, low[active], high[active])
            high[active] = self._first_from(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def _first_from(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        def is_below_target(
            query_indices: np.ndarray, midpoints: np.ndarray
        ) -> np.ndarray:
            return self._tokens[self._order[midpoints] + depth] < targets[query_indices]

        return arrays.batch_binary_search(low, high, is_below_target)


def sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007).

    Token values must be less than ``len(tokens)``, and the last token must be unique.
    """
    size = len(tokens)
    order = np.arange(size)
    tied = np.arange(size)
    rank = tokens.astype(np.int64)
    step = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank[np.minimum(suffixes + step, size - 1)]
        keys, key_order = arrays.sorted_with_order(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_group_start = np.diff(keys, prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        step = 2 * step
    return order


def _sorted_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix[:, np.lexsort(matrix)]


def _to_local_offsets(
    positions: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    segment_ids = np.searchsorted(starts, positions, "right") - 1
    return segment_ids, positions - starts[segment_ids]
