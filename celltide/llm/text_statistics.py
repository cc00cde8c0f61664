"""Per-document counts used by the quality rules, computed over the full text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from celltide.llm.arrays import (
    run_start_mask,
    distinct,
    duplicate_mask,
    flatten_non_empty,
    splitmix64,
    split_words,
)
from celltide.llm.frames import Columns, doc_id, map_slices, text_or_empty

REPEAT_WINDOW = 5
SHORT_WORD_LENGTH = 3
COUNT_COLUMNS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines that hold a word and equal an earlier line",
    "n_repeat_words": "words in a five-word window that the text has twice or more",
    "n_punctuation": "punctuation marks and symbols of any script",
    "n_upper_words": "words of two characters or more in capitals",
    "n_letterless_words": "words without a letter",
    "n_short_words": "words of up to three characters with a letter, mostly function words",
    "n_stutters": "words that equal the word before them",
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``COUNT_COLUMNS`` per row. Null or empty text yields all zeros."""
    schema = ", ".join(f"{name} long" for name in ("doc_id", *COUNT_COLUMNS))
    return map_slices(docs.select(doc_id(), text_or_empty()), _count, schema)


def _count(batch: pa.RecordBatch) -> Iterator[Columns]:
    tokens, doc_indices = split_words(batch["text"])
    vocab, word_ids = distinct(tokens)

    def sum_token_values(token_values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, token_values, len(batch)).astype(np.int64)

    def sum_vocab_values(vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        return sum_token_values(np.asarray(vocab_values)[word_ids])

    lengths = np.asarray(pc.utf8_length(vocab))
    has_letter = np.asarray(pc.match_substring_regex(vocab, r"\pL"))
    yield {
        "doc_id": batch["doc_id"],
        "n_words": np.bincount(doc_indices, minlength=len(batch)),
        "word_chars": sum_vocab_values(lengths),
        "n_symbols": sum_vocab_values(pc.count_substring_regex(vocab, "[#*$%&|<>]")),
        "n_dup_lines": _count_duplicate_lines(batch["text"]),
        "n_repeat_words": sum_token_values(_in_repeated_window(word_ids, doc_indices)),
        "n_punctuation": sum_vocab_values(pc.count_substring_regex(vocab, r"[\pP\pS]")),
        "n_upper_words": sum_vocab_values(
            np.asarray(pc.utf8_is_upper(vocab)) & (lengths > 1)
        ),
        "n_letterless_words": sum_vocab_values(~has_letter),
        "n_short_words": sum_vocab_values(has_letter & (lengths <= SHORT_WORD_LENGTH)),
        "n_stutters": sum_token_values(~run_start_mask(doc_indices, word_ids)),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    all_lines, doc_indices = flatten_non_empty(pc.split_pattern(texts, "\n"))
    unique_lines, line_ids = distinct(all_lines)
    is_duplicate = np.asarray(
        pc.match_substring_regex(unique_lines, r"[^\x20\x09-\x0D]")
    )[line_ids]
    is_duplicate[
        np.unique(doc_indices * len(unique_lines) + line_ids, return_index=True)[1]
    ] = False
    return np.bincount(doc_indices[is_duplicate], minlength=len(texts))


def _in_repeated_window(word_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same document.

    Candidates are found by hash, then compared word by word to rule out hash collisions.
    """
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(doc_indices[last_offset:] == doc_indices[:-last_offset])
    hashes = splitmix64(doc_indices[starts].view(np.uint64))
    for offset in range(REPEAT_WINDOW):
        hashes = splitmix64(hashes + word_ids[starts + offset].view(np.uint64))
    order = np.argsort(hashes)
    starts = starts[order[duplicate_mask(run_start_mask(hashes[order]))]]

    windows = np.stack(
        [
            doc_indices[starts],
            *(word_ids[starts + offset] for offset in range(REPEAT_WINDOW)),
        ]
    )
    order = np.lexsort(windows)
    starts = starts[order[duplicate_mask(run_start_mask(*windows[:, order]))]]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered
