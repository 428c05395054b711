"""Sort suffixes one bucket at a time (Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting").

For any two positions there is a shift below ``PERIOD`` that moves both into the difference cover. The
suffixes at those sampled positions are ranked first. After that no comparison reads more than ``PERIOD``
bytes, regardless of the common prefix length, and only the sample and one bucket are in memory at a time.
"""

from collections.abc import Iterator

import numpy as np

from postroom.llm.arrays import change_mask

PERIOD = 64
# Every residue modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])
BUCKET_SUFFIXES = 2**16

_SAMPLED = np.isin(
    (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_SHIFT = (_SAMPLED[:, None] & _SAMPLED).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts the suffixes of a byte array, treating it as right-padded with zeros."""

    def __init__(self, data: np.ndarray):
        n_periods = len(data) // PERIOD + 2
        padded = np.zeros((n_periods + 1) * PERIOD, np.uint8)
        padded[: len(data)] = data
        self._heads = np.ndarray(n_periods * PERIOD, f"S{PERIOD}", padded, strides=(1,))
        self._blocks = np.ndarray(n_periods * PERIOD, ">u8", padded, strides=(1,))
        self._ranks = self._rank_sample(
            (np.arange(n_periods)[:, None] * PERIOD + DIFFERENCE_COVER).ravel()
        )
        self._random = np.random.default_rng(0)

    def sorted_buckets(
        self, suffixes: np.ndarray, size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions in consecutive buckets of at most ``size`` suffixes."""
        pending = [suffixes]
        while pending:
            bucket = pending.pop()
            if len(bucket) > size:
                is_below_pivot = self._below(bucket, self._random.choice(bucket))
                pending += [bucket[~is_below_pivot], bucket[is_below_pivot]]
            elif len(bucket):
                order, is_group_start = self._by_head(bucket)
                yield self._break_ties(bucket[order], is_group_start)

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return the indices of the suffix pairs that share a prefix of ``length`` bytes."""
        matches = np.arange(len(left))
        for offset in range(0, length, 8):
            difference = (
                self._blocks[left[matches] + offset]
                ^ self._blocks[right[matches] + offset]
            )
            matches = matches[
                difference >> np.uint64(8 * max(offset + 8 - length, 0)) == 0
            ]
        return matches

    def _by_head(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order by the first ``PERIOD`` bytes, and a mask marking the start of each group of ties."""
        prefixes = self._heads[suffixes]
        order = np.argsort(self._blocks[suffixes].astype(np.uint64))
        order = order[np.argsort(prefixes[order], kind="stable")]
        return order, change_mask(
            *prefixes[order].view(np.uint64).reshape(len(order), -1).T
        )

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, which stays within the sample because it is periodic."""
        tied, is_group_start = self._by_head(sample)
        ranks = np.empty(len(sample), np.int64)
        positions = np.arange(len(sample))
        lookahead = len(DIFFERENCE_COVER)
        while len(tied):
            ranks[tied] = np.maximum.accumulate(np.where(is_group_start, positions, 0))
            is_tied = ~(is_group_start & np.roll(is_group_start, -1))
            tied = tied[is_tied]
            positions = positions[is_tied]
            # Suffixes that end before the lookahead position sort shortest first.
            next_ranks = np.where(
                tied + lookahead < len(ranks),
                ranks.take(tied + lookahead, mode="clip"),
                -1 - tied,
            )
            keys = 2 * len(ranks) * ranks[tied] + next_ranks
            order = np.argsort(keys)
            tied = tied[order]
            is_group_start = change_mask(keys[order])
            lookahead = 2 * lookahead
        return ranks

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes whose first ``PERIOD`` bytes are equal, returning -1, 0 or 1 for each pair."""
        shift = _SHIFT[left % PERIOD, right % PERIOD]
        left, right = (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % PERIOD]
            for positions in (left + shift, right + shift)
        )
        return np.sign(self._ranks[left] - self._ranks[right])

    def _below(self, suffixes: np.ndarray, pivot: int) -> np.ndarray:
        is_below_pivot = np.zeros(len(suffixes), bool)
        tied = np.arange(len(suffixes))
        for offset in range(0, PERIOD, 8):
            blocks = self._blocks[suffixes[tied] + offset]
            pivot_block = self._blocks[pivot + offset]
            is_below_pivot[tied] = blocks < pivot_block
            tied = tied[blocks == pivot_block]
        is_below_pivot[tied] = self._compare_tied(suffixes[tied], pivot) < 0
        return is_below_pivot

    def _break_ties(
        self, suffixes: np.ndarray, is_group_start: np.ndarray
    ) -> np.ndarray:
        """Quicksort all groups of ties at once, using a separate pivot for each group."""
        positions = np.arange(len(suffixes))
        while (is_tied := ~(is_group_start & np.roll(is_group_start, -1))).any():
            positions = positions[is_tied]
            is_group_start = is_group_start[is_tied]
            tied = suffixes[positions]
            group_ids = np.cumsum(is_group_start) - 1
            group_starts = np.flatnonzero(is_group_start)
            pivots = tied[
                group_starts
                + self._random.integers(np.diff(group_starts, append=len(tied)))
            ]
            keys = 3 * group_ids + self._compare_tied(tied, pivots[group_ids])
            order = np.argsort(keys, kind="stable")
            suffixes[positions], is_group_start = tied[order], change_mask(keys[order])
        return suffixes
