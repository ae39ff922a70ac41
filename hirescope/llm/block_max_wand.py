"""Threshold retrieval with block-max WAND (Ding and Suel, SIGIR 2011), vectorized over a batch of queries.

Each query has one cursor per term's posting list. The *pivot* is the first entry at which the lists' summed maximum
impacts reach the threshold; earlier entries are skipped. If the block maxima at the pivot sum to less than the
threshold, those blocks are skipped too. Only entries that pass both upper bounds are scored, and no entry above the
threshold is missed.
"""

import numpy as np

from hirescope.llm.batches import concat_ranges, find_run_starts

# Impacts are scaled by this factor and rounded up, so that upper bounds are exact integer sums.
_QUANTIZATION_SCALE = 2**24


class BlockMaxIndex:
    """Inverted index of ``(entry, impact)`` postings. Term ids start at 0, and each must have at least one posting."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 16,
    ):
        self._end = int(entries.max()) + 1
        term_count = int(terms.max()) + 1
        # End each posting list with a zero-impact sentinel past the last entry, where exhausted cursors stop.
        terms = np.concatenate([terms, np.arange(term_count)]).astype(np.int64)
        entries = np.concatenate([entries, np.full(term_count, self._end)])
        order = np.lexsort([entries, terms])
        self._entries, self._bases = entries[order], terms[order] * (self._end + 1)
        self._impacts = np.concatenate(
            [np.ceil(impacts * _QUANTIZATION_SCALE), np.zeros(term_count)]
        ).astype(np.int64)[order]
        self._keys = self._bases + self._entries

        self._heads = find_run_starts(self._bases)
        list_lengths = np.diff(self._heads, append=len(order))
        self._list_maxima = np.repeat(
            np.maximum.reduceat(self._impacts, self._heads), list_lengths
        )
        position_in_list = concat_ranges(np.zeros_like(list_lengths), list_lengths)
        block_starts = find_run_starts(
            self._bases, position_in_list // block_size, self._entries == self._end
        )
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._block_keys = np.maximum.reduceat(self._keys, block_starts)

        self._by_rank = np.argsort(self._entries, kind="stable")
        self._ranks = np.argsort(self._by_rank)
        self._rank_bits = len(order).bit_length()

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return ``(query, entry, score)`` arrays for all matches that reach ``threshold``, which must be positive.

        An entry's score is the sum of its impacts over the query's distinct terms.
        """
        min_score = max(int(threshold * _QUANTIZATION_SCALE), 1)
        hits = [np.zeros((3, 0), np.int64)]
        queries, cursors = self._promising(queries, self._heads[terms], min_score)
        while len(cursors):
            query_starts = find_run_starts(queries)
            cursor_counts = np.diff(query_starts, append=len(cursors))
            max_impacts = self._list_maxima[cursors]
            upper_bounds = np.cumsum(max_impacts)
            entries = self._entries[cursors]
            pivots = entries[
                np.searchsorted(
                    upper_bounds, (upper_bounds - max_impacts)[query_starts] + min_score
                )
            ]

            is_leading = entries <= np.repeat(pivots, cursor_counts)
            leading_indices = np.flatnonzero(is_leading)
            leading_counts = np.add.reduceat(is_leading, query_starts, dtype=np.int64)
            leading_starts = np.cumsum(leading_counts) - leading_counts
            bases = self._bases[cursors[leading_indices]]
            pivot_keys = bases + np.repeat(pivots, leading_counts)
            blocks = np.searchsorted(self._block_keys, pivot_keys)
            is_candidate = (
                np.add.reduceat(self._block_maxima[blocks], leading_starts) >= min_score
            )

            scores = self._scores(
                pivot_keys[np.repeat(is_candidate, leading_counts)],
                leading_counts[is_candidate],
            )
            candidates = np.stack(
                [queries[query_starts][is_candidate], pivots[is_candidate], scores]
            )
            hits.append(candidates[:, scores >= min_score])

            next_block_entries = (
                np.minimum.reduceat(self._block_keys[blocks] - bases, leading_starts)
                + 1
            )
            next_cursor_entries = np.where(
                leading_counts < cursor_counts,
                entries[np.minimum(query_starts + leading_counts, len(entries) - 1)],
                self._end,
            )
            targets = np.where(
                is_candidate,
                pivots + 1,
                np.minimum(next_block_entries, next_cursor_entries),
            )
            cursors[leading_indices] = np.searchsorted(
                self._keys, bases + np.repeat(targets, leading_counts)
            )
            is_active = self._entries[cursors] < self._end
            queries, cursors = self._promising(
                queries[is_active], cursors[is_active], min_score
            )
        hit_queries, hit_entries, hit_scores = np.concatenate(hits, axis=1)
        return hit_queries, hit_entries, hit_scores / _QUANTIZATION_SCALE

    def _promising(
        self, queries: np.ndarray, cursors: np.ndarray, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune queries without a pivot and return the remaining ``(queries, cursors)``, sorted by query and entry."""
        has_pivot = (np.bincount(queries, self._list_maxima[cursors]) >= min_score)[
            queries
        ]
        sorted_keys = np.sort(
            queries[has_pivot] << self._rank_bits | self._ranks[cursors[has_pivot]]
        )
        return (
            sorted_keys >> self._rank_bits,
            self._by_rank[sorted_keys & (2**self._rank_bits - 1)],
        )

    def _scores(
        self, lookup_keys: np.ndarray, segment_lengths: np.ndarray
    ) -> np.ndarray:
        """Sum the impacts for each segment of ``lookup_keys``, ignoring keys that are not in the index."""
        postings = np.searchsorted(self._keys, lookup_keys)
        cumulative_impacts = np.cumsum(
            np.where(self._keys[postings] == lookup_keys, self._impacts[postings], 0)
        )
        return np.diff(cumulative_impacts[np.cumsum(segment_lengths) - 1], prepend=0)
