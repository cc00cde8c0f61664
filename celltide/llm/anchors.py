"""Minimizers: a key for each suffix that depends only on its prefix.

The *anchor* of a suffix is the substring with the lowest hash within its first ``window`` bytes.
Suffixes that share that prefix have the same anchor, and adjacent suffixes usually do too.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from celltide.llm.arrays import run_start_mask

_HASH_BASE = 0x9E3779B97F4A7C15
# Number of suffixes hashed per chunk. Also caps the run length, regardless of text length.
_CHUNK_SIZE = 2**16


class AnchorRuns(NamedTuple):
    """Runs of consecutive suffixes that share an anchor."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    # Number of distinct anchor positions in the run; greater than one in periodic text.
    sightings: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, width: int
) -> Iterator[AnchorRuns]:
    """Group all suffixes of at least ``window`` bytes into runs by their ``width``-byte anchors.

    ``data`` holds the concatenated texts and ``offsets`` their boundaries. Run starts are indices
    into ``data``.
    """
    num_powers = min(len(data), _CHUNK_SIZE + window)
    powers = np.cumprod(np.full(num_powers, _HASH_BASE, np.uint64))
    inverse_powers = (
        np.cumprod(np.full(num_powers, pow(_HASH_BASE, -1, 2**64), np.uint64))
        * _HASH_BASE
    )
    position_mask = np.uint64(2 ** (_CHUNK_SIZE + window).bit_length() - 1)
    last_starts = offsets[1:] - window
    boundaries = np.concatenate([offsets[:-1], last_starts + 1])

    for chunk_start in range(0, len(data) - window + 1, _CHUNK_SIZE):
        chunk = data[chunk_start : chunk_start + _CHUNK_SIZE + window - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = (prefix_sums[width:] - prefix_sums[:-width]) * inverse_powers[
            : len(prefix_sums) - width
        ]
        packed_hashes = hashes & ~position_mask | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(packed_hashes, window - width + 1)

        is_start = run_start_mask(minimizers)
        is_start[
            boundaries[
                (boundaries >= chunk_start) & (boundaries < chunk_start + len(is_start))
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(is_start))
        anchors = hashes[minimizers[starts] & position_mask].view(np.int64)
        starts += chunk_start
        text_ids = np.searchsorted(offsets, starts, "right") - 1

        has_full_window = starts <= last_starts[text_ids]
        text_ids, starts, lengths, anchors = (
            a[has_full_window] for a in (text_ids, starts, lengths, anchors)
        )
        run_indices = np.flatnonzero(run_start_mask(text_ids, anchors))
        occurrences = np.diff(run_indices, append=len(text_ids))
        lengths = np.add.reduceat(lengths, run_indices)
        yield AnchorRuns(
            text_ids[run_indices],
            starts[run_indices],
            lengths,
            anchors[run_indices],
            occurrences,
        )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
