"""Build each document's word-shingle set, ordered by document frequency.

Documents are partitioned into blocks of bounded size. Each block pre-aggregates its shingle counts
and packs them into one row per hash bucket. Each bucket sums these counts and returns totals only
for shingles that occur in multiple documents. This avoids shuffling a row per shingle, and even the
most frequent shingle is sent only once per block.

Shingles are identified by a 64-bit hash, of which 32 bits are used for counting within a bucket. A
collision overestimates both shingles' frequencies, which costs time but does not affect results.
"""

import hashlib
import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from celltide.llm.arrays import (
    binary_array,
    run_start_mask,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    get_string_buffers,
    splitmix64,
    slice_by_bytes,
    split_words,
)
from celltide.llm.frames import (
    DOC_KEY_SCHEMA,
    Columns,
    arrow_schema,
    doc_key,
    store,
    text_or_empty,
)
from celltide.operators.skew import get_shuffle_partitions

_HASH_CHUNK_SIZE = 2**18
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 32
_BUCKET_COUNTS_SCHEMA = "block int, bucket int, tags binary, counts binary"
_PROFILE_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, n_shingles long, digest binary, shared array<long>, holders long, "
    "typicality double"
)


def build_shingle_profiles(
    docs: DataFrame, shingle_size: int, threshold_pct: int, block_bytes: int
) -> DataFrame:
    """Return each document's ``doc_key``, ``n_shingles`` and inputs for the similarity join.

    The following columns are null unless at least ``threshold_pct`` percent of the document's
    shingles also occur in other documents:

    - ``digest``: a hash of the shingle set, identical for identical sets.
    - ``shared``: the shingles that occur in other documents, rarest first. Populated for only one
      document per distinct set in each block.
    - ``holders``: the lowest document frequency among its most frequent ``threshold_pct`` percent
      of shingles.
    - ``typicality``: the mean log document frequency of its shingles.
    """
    texts, num_buckets = assign_blocks(docs, block_bytes)
    counts_schema = arrow_schema(_BUCKET_COUNTS_SCHEMA)
    profile_schema = arrow_schema(_PROFILE_SCHEMA)

    def count_block(block: pa.Table) -> pa.Table:
        return pa.table(
            _count_block(block, shingle_size, num_buckets), schema=counts_schema
        )

    def sum_bucket(partial_counts: pa.Table) -> pa.Table:
        return pa.table(_sum_bucket(partial_counts), schema=counts_schema)

    def profile_block(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        return pa.table(
            _profile_block(
                block, global_counts, shingle_size, threshold_pct, num_buckets
            ),
            schema=profile_schema,
        )

    blocks = _group_round_robin(texts, "block")
    partial_counts = blocks.applyInArrow(count_block, _BUCKET_COUNTS_SCHEMA)
    global_counts = _group_round_robin(partial_counts, "bucket").applyInArrow(
        sum_bucket, _BUCKET_COUNTS_SCHEMA
    )
    return blocks.cogroup(_group_round_robin(global_counts, "block")).applyInArrow(
        profile_block, _PROFILE_SCHEMA
    )


def assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``doc_key``, ``text`` and ``block``, and the number of blocks.

    Assignment must be deterministic across task retries, so it hashes the document key. If the
    duplicates of any one row would overflow a block, it hashes a materialized row id instead.
    """
    texts = docs.select(doc_key(), text_or_empty())
    row_bytes = F.octet_length("text") + _ROW_OVERHEAD_BYTES
    key_sizes = texts.groupBy("doc_key").agg(
        F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("once")
    )
    total_bytes, max_duplicate_bytes = key_sizes.agg(
        F.sum("total"), F.max(F.col("total") - F.col("once"))
    ).first()
    num_blocks = max(
        math.ceil((total_bytes or 0) / block_bytes), get_shuffle_partitions(docs)
    )

    row_hash = F.xxhash64("doc_key")
    if (max_duplicate_bytes or 0) > block_bytes:
        texts = store(
            texts.withColumn("serial", F.monotonically_increasing_id()),
            "numbered-texts",
        )
        row_hash = F.xxhash64("serial")
    return (
        texts.select(
            "doc_key", "text", F.pmod(row_hash, num_blocks).cast("int").alias("block")
        ),
        num_blocks,
    )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes.

    A text with at least one word but fewer than ``shingle_size`` forms a single shingle.
    """
    shingle_sets = []
    for chunk in slice_by_bytes(texts, texts, _HASH_CHUNK_SIZE):
        words, text_indices = split_words(pc.ascii_lower(chunk))
        word_hashes = _hash_words(words)
        n_words = np.bincount(text_indices, minlength=len(chunk))
        n_windows = np.maximum(n_words - shingle_size + 1, n_words > 0)
        window_starts = concat_ranges(lengths_to_offsets(n_words)[:-1], n_windows)
        available_words = np.repeat(n_words, n_windows)
        shingles = np.zeros(len(window_starts), np.uint64)
        for word_offset in range(shingle_size):
            updated_hashes = splitmix64(
                shingles + word_hashes.take(window_starts + word_offset, mode="clip")
            )
            shingles = np.where(word_offset < available_words, updated_hashes, shingles)
        for start, end in pairwise(lengths_to_offsets(n_windows).tolist()):
            sorted_shingles = np.sort(shingles[start:end])
            shingle_sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
    return shingle_sets


def _group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Group by a zero-based id, assigning groups round-robin to avoid hash partitioning skew."""
    return df.repartitionById(get_shuffle_partitions(df), id_col).groupBy(id_col)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word by summing the hashes of its (position, byte) pairs."""
    data, offsets = get_string_buffers(words)
    positions = concat_ranges(np.ones(len(words), np.int64), np.diff(offsets)).view(
        np.uint64
    )
    return np.add.reduceat(
        splitmix64((positions << 8 | data) * 0x9E3779B97F4A7C15), offsets[:-1]
    )


def _counter_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return each shingle's counter key: the bucket in the upper 32 bits, the tag in the lower."""
    return ((shingles >> 32) % num_buckets) << 32 | shingles & 0xFFFFFFFF


def _unpack(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_string_buffers(packed)
    return data.view(np.uint32), np.diff(offsets) // 4


def _count_block(block: pa.Table, shingle_size: int, num_buckets: int) -> Columns:
    shingles = np.concatenate(
        build_shingle_sets(block["text"].combine_chunks(), shingle_size)
    )
    keys, counts = np.unique(_counter_keys(shingles, num_buckets), return_counts=True)
    bucket_ids, sizes = np.unique(keys >> 32, return_counts=True)
    return {
        "block": pa.repeat(block["block"][0], len(bucket_ids)),
        "bucket": bucket_ids.astype(np.int32),
        "tags": binary_array(keys.astype(np.uint32), sizes),
        "counts": binary_array(counts.astype(np.uint32), sizes),
    }


def _sum_bucket(partial_counts: pa.Table) -> Columns:
    (tags, sizes), (counts, _) = _unpack(partial_counts["tags"]), _unpack(
        partial_counts["counts"]
    )
    _, tag_indices = np.unique(tags, return_inverse=True)
    totals = (
        np.bincount(tag_indices, counts)
        .clip(max=2**32 - 1)
        .astype(np.uint32)[tag_indices]
    )
    is_shared = totals > 1
    row_indices, sizes = np.unique(
        lengths_to_parent_indices(sizes)[is_shared], return_counts=True
    )
    return {
        "block": partial_counts["block"].take(row_indices),
        "bucket": partial_counts["bucket"].take(row_indices),
        "tags": binary_array(tags[is_shared], sizes),
        "counts": binary_array(totals[is_shared], sizes),
    }


def _profile_block(
    block: pa.Table,
    global_counts: pa.Table,
    shingle_size: int,
    threshold_pct: int,
    num_buckets: int,
) -> Columns:
    global_counts = global_counts.sort_by("bucket")
    (tags, sizes), (totals, _) = _unpack(global_counts["tags"]), _unpack(
        global_counts["counts"]
    )
    shared_keys = (
        np.repeat(np.asarray(global_counts["bucket"]).astype(np.uint64), sizes) << 32
        | tags
    )
    # Append a sentinel key that matches no shingle to keep searchsorted indices in bounds.
    shared_keys = np.append(shared_keys, ~np.uint64(0))
    totals = np.append(totals, 1)

    shingle_sets = build_shingle_sets(block["text"].combine_chunks(), shingle_size)
    columns = {
        name: [None] * len(shingle_sets)
        for name in ("digest", "shared", "holders", "typicality")
    }
    seen_digests = set()
    for row, shingles in enumerate(shingle_sets):
        keys = _counter_keys(shingles, num_buckets)
        key_indices = np.searchsorted(shared_keys, keys)
        is_shared = shared_keys[key_indices] == keys
        min_overlap = -(-len(shingles) * threshold_pct // 100)
        if not 0 < min_overlap <= np.count_nonzero(is_shared):
            continue
        doc_freqs = totals[key_indices[is_shared]]
        order = np.argsort(doc_freqs, kind="stable")
        digest = columns["digest"][row] = hashlib.blake2b(
            shingles, digest_size=16
        ).digest()
        columns["holders"][row] = int(doc_freqs[order[-min_overlap]])
        columns["typicality"][row] = np.log(doc_freqs).sum() / len(shingles)
        if digest not in seen_digests:
            seen_digests.add(digest)
            columns["shared"][row] = shingles[is_shared][order].view(np.int64)
    return {
        "doc_key": block["doc_key"],
        "n_shingles": list(map(len, shingle_sets)),
        **columns,
    }
