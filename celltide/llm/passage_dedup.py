"""Remove long passages that occur more than once, using a sharded suffix array.

A single suffix array over the corpus would shuffle tens of bytes per byte of text. However, only
suffixes that share their first ``min_bytes`` need to be colocated, and those have the same anchor
(see :mod:`celltide.llm.anchors`). The array is therefore sharded by anchor:

1. Count the anchors. A suffix whose anchor occurs once is unique and needs no sorting.
2. Shuffle the remaining suffixes as *pieces*: the bytes spanned by a run with the same anchor.
   Identical pieces are deduplicated and counted map-side, so each is sent only once per task.
3. Replace skewed anchors (too many distinct pieces, as at the boundary of a common passage) with
   longer ones. The longest anchor is the full prefix, which only identical pieces share.
4. Sort each shard bucket by bucket (see :mod:`celltide.llm.suffix_array`). A suffix is repeated
   if its prefix matches a neighbor's or its piece has multiple copies.

Hashes are used only for partitioning; removal always requires a byte comparison. The stages emit
the *unique* suffixes, which each have a single position, so results never fan out to duplicates.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.llm.anchors import find_anchor_runs
from celltide.llm.arrays import (
    binary_array,
    run_start_mask,
    list_array,
    list_lengths,
    lengths_to_parent_indices,
    concat_ranges,
    get_string_buffers,
)
from celltide.llm.frames import (
    Columns,
    arrow_schema,
    doc_id,
    map_slices,
    store,
    materialize_with_metrics,
    text_or_empty,
)
from celltide.llm.suffix_array import find_repeated_prefixes
from celltide.operators.joins import join_dimension
from celltide.operators.skew import get_shuffle_partitions

_POSITION_SCHEMA = "doc_id long, text_hash long, start int"
_RUN_SCHEMA = f"{_POSITION_SCHEMA}, length int"
_PIECE_SCHEMA = f"{_POSITION_SCHEMA}, anchor long, bytes binary, copies long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"
_SHARDS_PER_TASK = 4
# Anchors with fewer bytes than this are not worth splitting, regardless of task size.
_SMALL_ANCHOR_BYTES = 2**16


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 2 * 2**20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries, but may be within
    the same document and may overlap. Matches are found in the original input, and all occurrences
    are removed. ``shard_bytes`` sets how much text a task sorts at once and does not affect the
    result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed spans
    as ``start`` and exclusive ``end``) and ``kept_bytes``, which is binary because a span boundary
    may fall inside a multibyte character.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Duplicate
    rows count as repeats of each other. Ids are passed through and may be null or duplicated.
    Empty input returns no rows.
    """
    texts = docs.select(
        doc_id(),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    unique_anchor_runs = store(
        _collect_runs_by_document(_find_unique_anchor_runs(texts, min_bytes)),
        "lone-runs",
    )
    pieces = _extract_candidate_pieces(
        _with_unique_runs(texts, unique_anchor_runs), min_bytes
    )
    shards = _assign_shards(pieces, min_bytes, shard_bytes)
    unique_suffix_runs = _collect_runs_by_document(_find_unique_runs(shards, min_bytes))

    merged_runs = F.flatten(F.collect_list("unique")).alias("unique")
    unique_runs = store(
        unique_anchor_runs.union(unique_suffix_runs)
        .groupBy("document")
        .agg(merged_runs),
        "unique-runs",
    )
    return _remove_repeated_spans(_with_unique_runs(texts, unique_runs), min_bytes)


def _anchor_widths(min_bytes: int) -> list[int]:
    """Return ascending anchor widths, from the default (long runs) to one piece per suffix."""
    return sorted({math.ceil(min_bytes / 3), math.ceil(0.9 * min_bytes), min_bytes})


def _find_unique_anchor_runs(texts: DataFrame, min_bytes: int) -> DataFrame:
    width = _anchor_widths(min_bytes)[0]

    def find_anchors(batch: pa.RecordBatch) -> Iterator[Columns]:
        data, offsets = get_string_buffers(batch["bytes"])
        for runs in find_anchor_runs(data, offsets, min_bytes, width):
            yield {
                **runs._asdict(),
                **_position_columns(batch, runs.text, runs.start - offsets[runs.text]),
            }

    runs = map_slices(
        texts, find_anchors, f"{_RUN_SCHEMA}, anchor long, sightings int", "bytes"
    )
    run_aggs = (
        F.first(name).alias(name) for name in ("doc_id", "text_hash", "start", "length")
    )
    anchors = runs.groupBy("anchor").agg(
        F.sum("sightings").alias("sightings"), *run_aggs
    )
    return anchors.filter(F.col("sightings") == 1)


def _extract_candidate_pieces(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Extract pieces for all suffixes not already covered by the ``unique`` runs."""
    width = _anchor_widths(min_bytes)[0]

    def extract_pieces(batch: pa.RecordBatch) -> Iterator[Columns]:
        data, offsets = get_string_buffers(batch["bytes"])
        rows, starts, ends = _find_repeated_spans(
            batch["unique"], np.diff(offsets), min_bytes
        )
        candidate_spans = {
            **_position_columns(batch, rows, starts),
            "bytes": _substrings(data, offsets[rows] + starts, offsets[rows] + ends),
            "copies": np.ones(len(rows), np.int64),
        }
        yield from _split_by_anchor(pa.record_batch(candidate_spans), min_bytes, width)

    return map_slices(texts, extract_pieces, _PIECE_SCHEMA, "bytes")


def _split_by_anchor(
    pieces: pa.RecordBatch, min_bytes: int, width: int
) -> Iterator[Columns]:
    data, offsets = get_string_buffers(pieces["bytes"])
    offset_deltas = np.asarray(pieces["start"]) - offsets[:-1]
    for runs in find_anchor_runs(data, offsets, min_bytes, width):
        yield {
            **_position_columns(
                pieces, runs.text, runs.start + offset_deltas[runs.text]
            ),
            "anchor": runs.anchor,
            "bytes": _substrings(
                data, runs.start, runs.start + runs.length + min_bytes - 1
            ),
            "copies": pieces["copies"].take(runs.text),
        }


def _assign_shards(pieces: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    """Assign each distinct piece a ``shard``, splitting anchors too large for a shard or task."""
    num_partitions = get_shuffle_partitions(pieces)
    pieces, total_bytes = _deduplicate_pieces(pieces)
    max_anchor_bytes = min(
        shard_bytes, max(total_bytes // num_partitions, _SMALL_ANCHOR_BYTES)
    )
    unskewed_dfs = []
    for width in _anchor_widths(min_bytes)[1:]:
        anchors = pieces.groupBy("anchor").agg(F.sum("n_bytes").alias("load"))
        skewed_anchors, metrics = materialize_with_metrics(
            anchors.filter(F.col("load") > max_anchor_bytes),
            "crowded-anchors",
            load=F.sum("load"),
        )
        if not metrics.load:
            break
        flagged = join_dimension(
            pieces, skewed_anchors, ["anchor"], "left", salt_by="text_hash"
        )
        unskewed_dfs.append(flagged.filter(F.isnull("load")).drop("load"))
        pieces, added_bytes = _deduplicate_pieces(
            _split_by_longer_anchors(
                flagged.filter(F.isnotnull("load")), min_bytes, width
            )
        )
        total_bytes += added_bytes - metrics.load

    num_shards = max(
        math.ceil(total_bytes / shard_bytes), _SHARDS_PER_TASK * num_partitions
    )
    all_pieces = reduce(DataFrame.unionByName, unskewed_dfs, pieces)
    return all_pieces.withColumn("shard", F.pmod(F.xxhash64("anchor"), num_shards))


def _deduplicate_pieces(pieces: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the distinct pieces and return them with their total size in bytes.

    An arbitrary position is kept, since positions matter only for pieces that occur once.
    """
    position_aggs = (
        F.first(name).alias(name) for name in ("doc_id", "text_hash", "start")
    )
    deduplicated = pieces.groupBy("anchor", "bytes").agg(
        F.sum("copies").alias("copies"), *position_aggs
    )
    materialized, metrics = materialize_with_metrics(
        deduplicated.withColumn("n_bytes", F.length("bytes")),
        "pieces",
        n_bytes=F.sum("n_bytes"),
    )
    return materialized, metrics.n_bytes or 0


def _split_by_longer_anchors(
    pieces: DataFrame, min_bytes: int, width: int
) -> DataFrame:
    def split_pieces(batch: pa.RecordBatch) -> Iterator[Columns]:
        return _split_by_anchor(batch, min_bytes, width)

    return map_slices(pieces, split_pieces, _PIECE_SCHEMA, "bytes")


def _find_unique_runs(shards: DataFrame, min_bytes: int) -> DataFrame:
    """Sort the suffixes in each shard and return the runs of unique suffixes."""
    schema = arrow_schema(_RUN_SCHEMA)

    def sort_shard(pieces: pa.Table) -> pa.Table:
        data, offsets = get_string_buffers(pieces["bytes"])
        suffix_counts = np.diff(offsets) - min_bytes + 1
        suffixes = concat_ranges(offsets[:-1], suffix_counts)
        piece_indices = lengths_to_parent_indices(suffix_counts)
        is_duplicate = np.asarray(pieces["copies"])[piece_indices] > 1
        is_unique = ~(is_duplicate | find_repeated_prefixes(data, suffixes, min_bytes))

        suffixes = suffixes[is_unique]
        piece_indices = piece_indices[is_unique]
        run_starts = np.flatnonzero(
            run_start_mask(piece_indices, suffixes - np.arange(len(suffixes)))
        )
        offset_deltas = np.asarray(pieces["start"]) - offsets[:-1]
        positions = _position_columns(
            pieces,
            piece_indices[run_starts],
            suffixes[run_starts] + offset_deltas[piece_indices[run_starts]],
        )
        return pa.table(
            {**positions, "length": np.diff(run_starts, append=len(suffixes))},
            schema=schema,
        )

    return (
        shards.drop("anchor", "n_bytes")
        .groupBy("shard")
        .applyInArrow(sort_shard, _RUN_SCHEMA)
    )


def _remove_repeated_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    def remove_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
        data, offsets = get_string_buffers(batch["bytes"])
        text_lengths = np.diff(offsets)
        rows, starts, ends = _find_repeated_spans(
            batch["unique"], text_lengths, min_bytes
        )
        is_new_span = run_start_mask(rows)
        is_new_span[1:] |= starts[1:] > ends[:-1]
        rows = rows[is_new_span]
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]

        keep_mask = np.ones(len(data), bool)
        for start, end in zip(
            offsets[rows] + starts, offsets[rows] + ends, strict=True
        ):
            keep_mask[start:end] = False
        n_removed = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": text_lengths,
            "removed": list_array(spans, np.bincount(rows, minlength=len(batch))),
            "kept_bytes": binary_array(data[keep_mask], text_lengths - n_removed),
        }

    return map_slices(texts, remove_spans, _RESULT_SCHEMA, "bytes")


def _collect_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect runs into a ``unique`` array per ``document``, bounded in size by the text length."""
    keyed = runs.select(
        F.struct("doc_id", "text_hash").alias("document"), "start", "length"
    )
    collected_runs = F.collect_list(F.struct("start", "length")).alias("unique")
    # A document's runs come from different tasks, so map-side aggregation would save nothing.
    return keyed.repartition("document").groupBy("document").agg(collected_runs)


def _with_unique_runs(texts: DataFrame, unique_runs: DataFrame) -> DataFrame:
    keyed = texts.withColumn("document", F.struct("doc_id", "text_hash"))
    return keyed.join(unique_runs, "document", "left").drop("document")


def _find_repeated_spans(
    unique_runs: pa.ListArray, text_lengths: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of the byte span covered by each gap between unique runs."""
    runs = unique_runs.flatten()
    row_indices = np.arange(len(text_lengths))
    # Append an empty sentinel run after each text's last suffix to close its final gap.
    rows = np.concatenate(
        [lengths_to_parent_indices(list_lengths(unique_runs)), row_indices]
    )
    starts = np.concatenate([runs.field("start"), text_lengths - min_bytes + 1])
    ends = starts + np.concatenate([runs.field("length"), np.zeros_like(row_indices)])
    order = np.lexsort((starts, rows))
    rows = rows[order]
    starts = starts[order]
    ends = ends[order]

    gap_starts = np.where(run_start_mask(rows), 0, np.roll(ends, 1))
    is_gap = gap_starts < starts
    return rows[is_gap], gap_starts[is_gap], starts[is_gap] + min_bytes - 1


def _position_columns(
    source: pa.RecordBatch | pa.Table, rows: np.ndarray, starts: np.ndarray
) -> Columns:
    return {
        "doc_id": source["doc_id"].take(rows),
        "text_hash": source["text_hash"].take(rows),
        "start": starts,
    }


def _substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    view = memoryview(data)
    joined = b"".join(
        view[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )
    return binary_array(np.frombuffer(joined, np.uint8), ends - starts)
