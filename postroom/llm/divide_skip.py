"""T-occurrence search over inverted lists (Li, Lu and Lu, "Efficient merging and filtering algorithms for
approximate string searches").

A set is similar to a query only if it appears in at least T of the query's posting lists. DivideSkip splits off
the longest lists, merges the rest with a heap, and probes the long lists only for the resulting candidates.
"""

from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

from postroom.llm.arrays import change_mask, counts_to_offsets, concat_ranges

# The paper's coefficient for the cost of a binary search relative to a merge step.
PROBE_COST = 0.0085


def merge_skip(
    posting_lists: list[list[int]], min_occurrences: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, count)`` in ascending order for ids in at least ``min_occurrences`` of the sorted lists."""
    heap = [
        (postings[0], list_id)
        for list_id, postings in enumerate(posting_lists)
        if postings
    ]
    heapify(heap)
    while len(heap) >= min_occurrences:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heappop(heap)[1])
        if len(popped) >= min_occurrences:
            yield min_id, len(popped)
            target = min_id + 1
        else:
            popped += [
                heappop(heap)[1] for _ in range(min_occurrences - 1 - len(popped))
            ]
            target = heap[0][0]
        for list_id in popped:
            if (position := bisect_left(posting_lists[list_id], target)) < len(
                posting_lists[list_id]
            ):
                heappush(heap, (posting_lists[list_id][position], list_id))


class InvertedIndex:
    """Posting lists for the sets selected by ``is_indexed``. Sets are given as ``tokens`` sorted by ``set_ids``."""

    def __init__(
        self,
        set_ids: np.ndarray,
        tokens: np.ndarray,
        is_indexed: np.ndarray,
        threshold: Fraction,
    ):
        self._count = len(is_indexed)
        self._indexed = is_indexed
        self._threshold = threshold
        self._sizes = np.bincount(set_ids, minlength=self._count)
        self._bounds = counts_to_offsets(self._sizes)
        _, list_ids, token_counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._shared = np.bincount(
            set_ids[token_counts[list_ids] > 1], minlength=self._count
        )
        # All posting lists share one sorted array; each entry is encoded as its list's base plus its set id.
        self._bases = list_ids * self._count
        self._entries = np.sort((self._bases + set_ids)[is_indexed[set_ids]])
        self._list_starts = counts_to_offsets(
            np.bincount(list_ids[is_indexed[set_ids]], minlength=len(token_counts))
        )[list_ids]

    def similar(
        self, query_id: int, is_candidate: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        """Yield the id and Jaccard similarity of each candidate before the query that meets the threshold, in order."""
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator
        required_overlap = -(
            -numerator
            * (self._sizes + self._sizes[query_id])
            // (numerator + denominator)
        )
        is_candidate = (
            is_candidate
            & self._indexed
            & (required_overlap <= np.minimum(self._shared, self._shared[query_id]))
        )
        is_candidate[query_id:] = False
        if not is_candidate.any():
            return

        query_slice = slice(self._bounds[query_id], self._bounds[query_id + 1])
        bases = self._bases[query_slice]
        starts = self._list_starts[query_slice]
        lengths = np.searchsorted(self._entries, bases + query_id) - starts
        min_occurrences = int(required_overlap[is_candidate].min())
        num_long_lists = min(
            int(min_occurrences / (PROBE_COST * np.log2(lengths.max() + 1) + 1)),
            min_occurrences - 1,
        )
        short_lists, long_lists = np.split(
            np.argsort(lengths), [len(lengths) - num_long_lists]
        )

        entries = self._entries[
            concat_ranges(starts[short_lists], lengths[short_lists])
        ]
        list_ids, set_ids = np.divmod(
            entries[is_candidate[entries % self._count]], self._count
        )
        offsets, set_ids = [
            *np.flatnonzero(change_mask(list_ids)).tolist(),
            len(list_ids),
        ], set_ids.tolist()
        long_bases = np.sort(bases[long_lists])
        for candidate, overlap in merge_skip(
            [set_ids[start:end] for start, end in zip(offsets, offsets[1:])],
            min_occurrences - num_long_lists,
        ):
            probes = long_bases + candidate
            overlap += np.count_nonzero(
                self._entries.take(self._entries.searchsorted(probes), mode="clip")
                == probes
            )
            if overlap >= required_overlap[candidate]:
                yield candidate, overlap / (
                    self._sizes[query_id] + self._sizes[candidate] - overlap
                )
