"""Blockwise suffix sorting with a difference-cover sample (Kärkkäinen, 2007).

Only suffixes at cover positions are ranked up front. For any two positions, a small common offset
maps both to cover positions, so two suffixes that share their first ``PERIOD`` bytes can be ordered
with one rank comparison, regardless of the length of their common prefix. The suffix array is
generated one bucket at a time and is never fully materialized.
"""

from collections.abc import Iterator

import numpy as np

from celltide.llm.arrays import run_start_mask, duplicate_mask

PERIOD = 64
# A minimum difference cover: every residue modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

_RESIDUES = np.arange(PERIOD)
_IN_COVER = np.isin((_RESIDUES[:, None] + _RESIDUES) % PERIOD, DIFFERENCE_COVER)
# For each pair of residues, the smallest offset that maps both into the cover.
_COMMON_COVER_OFFSET = (_IN_COVER[:, None] & _IN_COVER).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, _RESIDUES)
_SAMPLES_PER_SPLITTER = 32


class SuffixSorter:
    """Sorts arbitrary subsets of the suffixes of a byte string."""

    def __init__(self, data: np.ndarray):
        n_periods = len(data) // PERIOD + 2
        self._data = np.zeros((n_periods + 1) * PERIOD, np.uint8)
        self._data[: len(data)] = data
        self._random = np.random.default_rng(0)
        self._ranks = self._rank_sample(
            (PERIOD * np.arange(n_periods)[:, None] + DIFFERENCE_COVER).ravel()
        )

    def prefixes(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return the first ``length`` bytes of each suffix."""
        n_windows = len(self._data) - length + 1
        return np.ndarray(n_windows, f"S{length}", self._data, strides=(1,))[suffixes]

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int
    ) -> Iterator[np.ndarray]:
        """Yield ``suffixes`` in sorted order, in buckets of roughly ``bucket_size``."""
        sample_size = len(suffixes) // bucket_size * _SAMPLES_PER_SPLITTER
        sample = self._random.choice(
            suffixes, min(sample_size, len(suffixes)), replace=False
        )
        for splitter in self._sort(sample)[
            _SAMPLES_PER_SPLITTER::_SAMPLES_PER_SPLITTER
        ]:
            is_smaller = self._precede(suffixes, splitter)
            yield self._sort(suffixes[is_smaller])
            suffixes = suffixes[~is_smaller]
        yield self._sort(suffixes)

    def _rank_sample(self, positions: np.ndarray) -> np.ndarray:
        """Rank the cover suffixes by prefix doubling.

        This works because a cover position plus a multiple of ``PERIOD`` is also a cover position.
        """
        order, is_run_start = self._sort_by_head(positions)
        ranks = np.empty(len(order), np.int64)
        ranks[order] = _run_starts(is_run_start)
        tied = order[duplicate_mask(is_run_start)]
        step = len(DIFFERENCE_COVER)
        while len(tied):
            # When the lookup is out of bounds, the shorter suffix sorts first.
            next_ranks = np.where(
                tied + step < len(ranks), ranks.take(tied + step, mode="clip"), ~tied
            )
            order = np.lexsort((next_ranks, ranks[tied]))
            tied, next_ranks = tied[order], next_ranks[order]
            is_run_start = run_start_mask(ranks[tied], next_ranks)
            ranks[tied] += _run_starts(is_run_start) - _run_starts(
                run_start_mask(ranks[tied])
            )
            tied = tied[duplicate_mask(is_run_start)]
            step = 2 * step
        return ranks

    def _sort_by_head(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefixes = self.prefixes(suffixes, PERIOD)
        order = np.argsort(prefixes)
        return order, run_start_mask(prefixes[order])

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then quicksort all tied groups at once by rank."""
        order, is_run_start = self._sort_by_head(suffixes)
        result = suffixes[order]
        shuffled = self._random.permutation(
            np.flatnonzero(duplicate_mask(is_run_start))
        )
        tied = result[shuffled]
        group_start = _run_starts(is_run_start)[shuffled]
        while len(tied):
            # The last suffix written to a group's start index becomes that group's pivot.
            result[group_start] = tied
            pivot = result[group_start]
            is_smaller = self._rank_lower(tied, pivot)
            is_pivot = tied == pivot
            n_smaller = np.bincount(group_start[is_smaller], minlength=len(result))[
                group_start
            ]
            group_start = np.where(
                is_smaller, group_start, group_start + n_smaller + ~is_pivot
            )
            result[group_start[is_pivot]] = tied[is_pivot]
            tied = tied[~is_pivot]
            group_start = group_start[~is_pivot]
        return result

    def _precede(self, suffixes: np.ndarray, splitter: int) -> np.ndarray:
        """Return a mask of the suffixes that sort before ``splitter``."""
        is_smaller = np.zeros(len(suffixes), bool)
        tied = np.arange(len(suffixes))
        for depth in range(PERIOD):
            suffix_bytes = self._data[suffixes[tied] + depth]
            splitter_byte = self._data[splitter + depth]
            is_smaller[tied] = suffix_bytes < splitter_byte
            tied = tied[suffix_bytes == splitter_byte]
        is_smaller[tied] = self._rank_lower(suffixes[tied], splitter)
        return is_smaller

    def _rank_lower(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        """Return whether ``left`` sorts before ``right``, assuming ``PERIOD`` equal leading bytes."""
        offset = _COMMON_COVER_OFFSET[left % PERIOD, right % PERIOD]
        return self._rank(left + offset) < self._rank(right + offset)

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % PERIOD]
        ]


def find_repeated_prefixes(
    data: np.ndarray, suffixes: np.ndarray, length: int, bucket_size: int = 2**15
) -> np.ndarray:
    """Return a mask of the ``suffixes`` that share their first ``length`` bytes with another one.

    Such suffixes are adjacent in the suffix array, possibly across a bucket boundary.
    """
    sorter = SuffixSorter(data)
    is_repeated = np.zeros(len(data), bool)
    last_suffix = suffixes[:0]
    for bucket in sorter.sorted_buckets(suffixes, bucket_size):
        bucket = np.concatenate([last_suffix, bucket])
        is_repeated[
            bucket[duplicate_mask(run_start_mask(sorter.prefixes(bucket, length)))]
        ] = True
        last_suffix = bucket[-1:]
    return is_repeated[suffixes]


def _run_starts(is_run_start: np.ndarray) -> np.ndarray:
    """Return, for each row, the start index of its run of equal rows."""
    return np.maximum.accumulate(
        np.where(is_run_start, np.arange(len(is_run_start)), 0)
    )
