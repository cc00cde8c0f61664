"""NumPy and Arrow helpers for vectorized operations on the words or bytes of a batch."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Item = TypeVar("Item")
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of the flattened lists."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def duplicate_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of rows equal to an adjacent row, given a :func:`run_start_mask` result."""
    is_duplicate = ~is_run_start
    is_duplicate[:-1] |= ~is_run_start[1:]
    return is_duplicate


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def get_string_buffers(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array with no nulls."""
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary array from consecutive slices of ``values`` with the given lengths."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from consecutive slices of ``values`` with the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return np.asarray(lists.value_lengths().fill_null(0), np.int64)


def flatten_non_empty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists and return the non-empty strings with their parent list indices."""
    items = lists.flatten()
    is_non_empty = np.asarray(pc.binary_length(items)) > 0
    return (
        items.filter(is_non_empty),
        lengths_to_parent_indices(list_lengths(lists))[is_non_empty],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words with the index of each word's text."""
    return flatten_non_empty(pc.ascii_split_whitespace(texts))


def distinct(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the strings and return the distinct values and each string's index."""
    encoded = strings.dictionary_encode()
    return encoded.dictionary, np.asarray(encoded.indices, np.int64)


def interleave(mask: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Merge two arrays, taking the next item of ``first`` if ``mask`` is true, else ``second``."""
    positions = np.where(mask, mask.cumsum(), len(first) + (~mask).cumsum())
    return pa.concat_arrays([first, second]).take(positions - 1)


def slice_by_bytes(rows: Rows, strings: pa.Array, max_bytes: int) -> Iterator[Rows]:
    """Split ``rows`` into slices with at most ``max_bytes`` bytes of ``strings``, plus one row."""
    slice_ids = (
        lengths_to_offsets(np.asarray(pc.binary_length(strings)))[:-1] // max_bytes
    )
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(slice_ids)).tolist(), len(rows)]
    ):
        yield rows.slice(start, end - start)


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group items into batches, yielding each once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
