"""Pack token ids into fixed-length training sequences."""

import base64
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.llm.arrays import binary_array, batch_by_size, get_string_buffers
from celltide.llm.best_fit import best_fit_decreasing
from celltide.llm.frames import Columns, arrow_schema, doc_id, text_or_empty

END_OF_TEXT = "<|endoftext|>"
# Pre-tokenization regex used by GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Before a lookahead, the regex engine keeps one backtracking entry per repetition and overflows at
# a million. Consuming whitespace in strides gives identical matches without chunking the text.
_STRIDED_SPLIT_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"\s(?:(?:\s{64}){64})*\s{0,4095}(?!\S)"
)

_SEQUENCE_SCHEMA = (
    "id_bytes int, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)


class Segment(NamedTuple):
    """A slice of a document's tokens, starting at ``offset`` and at most one sequence long."""

    doc_id: int | None
    offset: int
    ids: np.ndarray


def load_tiktoken_encoding(path: str | Path) -> tiktoken.Encoding:
    """Load a byte-level tokenizer from a ``.tiktoken`` file, using the next id for end-of-text."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    special_tokens = {END_OF_TEXT: max(ranks.values()) + 1}
    return tiktoken.Encoding(
        Path(path).stem,
        pat_str=_STRIDED_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer: tiktoken.Encoding,
    length: int = 2048,
    pool_tokens: int = 2**22,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``length`` using best-fit decreasing.

    Each document is tokenized whole and terminated with the end-of-text id. Only documents longer
    than a sequence are split, into full sequences and a remainder; no tokens are dropped. Each
    task packs ``pool_tokens`` at a time, so there is no shuffle, but which documents share a
    sequence depends on the input partitioning.

    Returns one row per sequence:

    - ``sequence_id`` (unique but not consecutive) and ``n_tokens`` (excluding padding).
    - ``input_ids``: ``length`` little-endian integers of ``id_bytes``, padded with end-of-text ids.
    - ``position_ids``: same encoding, reset to 0 at each segment and padded with 0.
    - ``cu_seqlens``: cumulative segment lengths starting at 0, for variable-length attention.
    - ``doc_ids`` and ``doc_offsets``: each segment's document and its token offset within it.

    A null or empty text encodes to just the end-of-text id. A literal end-of-text marker is encoded
    as ordinary text. Duplicate rows are packed separately, and null ids are passed through.
    Segments of equal length are placed in input order. Empty input returns no rows.
    """
    schema = arrow_schema(_SEQUENCE_SCHEMA)
    id_dtype = np.dtype("<u2" if max(tokenizer.n_vocab, length) <= 2**16 else "<u4")

    def iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
        for batch in batches:
            for document_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"], strict=True
            ):
                ids = _encode(tokenizer, text.as_py()).astype(id_dtype)
                for offset in range(0, len(ids), length):
                    yield Segment(document_id, offset, ids[offset : offset + length])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in batch_by_size(
            iter_segments(batches), lambda segment: len(segment.ids), pool_tokens
        ):
            yield pa.RecordBatch.from_pydict(
                _pack_batch(segments, length, tokenizer.eot_token), schema
            )

    packed = docs.select(doc_id(), text_or_empty()).mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory and read them back.

    Spark's commit protocol ensures that a lost executor leaves no partial or duplicate files.
    """
    sequences.write.parquet(path, mode="errorifexists")
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrices(sequences: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow table of packed sequences to id and position matrices, one row each."""
    if not len(sequences):
        return np.empty((0, 0), np.uint16), np.empty((0, 0), np.uint16)
    id_dtype = f"<u{sequences['id_bytes'][0].as_py()}"
    ids, positions = (
        get_string_buffers(sequences[name])[0] for name in ("input_ids", "position_ids")
    )
    shape = len(sequences), -1
    return ids.view(id_dtype).reshape(shape), positions.view(id_dtype).reshape(shape)


def _encode(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    return np.append(
        tokenizer.encode_to_numpy(text, disallowed_special=()), tokenizer.eot_token
    )


def _pack_batch(segments: list[Segment], length: int, pad_token_id: int) -> Columns:
    bins = best_fit_decreasing([len(segment.ids) for segment in segments], length)
    sequences = [[segments[index] for index in indices] for indices in bins]
    ids = np.full((len(sequences), length), pad_token_id, segments[0].ids.dtype)
    positions = np.zeros_like(ids)
    position_range = np.arange(length)
    cu_seqlens = [
        [0, *accumulate(len(segment.ids) for segment in sequence)]
        for sequence in sequences
    ]
    for row, (sequence, starts) in enumerate(zip(sequences, cu_seqlens, strict=True)):
        for segment, start in zip(sequence, starts[:-1], strict=True):
            size = len(segment.ids)
            ids[row, start : start + size] = segment.ids
            positions[row, start : start + size] = position_range[:size]
    row_lengths = np.full(len(sequences), length)
    return {
        "id_bytes": np.full(len(sequences), ids.itemsize),
        "n_tokens": [ends[-1] for ends in cu_seqlens],
        "input_ids": binary_array(ids.ravel(), row_lengths),
        "position_ids": binary_array(positions.ravel(), row_lengths),
        "cu_seqlens": cu_seqlens,
        "doc_ids": [[segment.doc_id for segment in sequence] for sequence in sequences],
        "doc_offsets": [
            [segment.offset for segment in sequence] for sequence in sequences
        ],
    }
