import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from celltide.llm.passage_dedup import remove_repeated_passages
from celltide.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.support import documents, random_text
from tests.support import sort_rows


def brute_force_dedup(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + min_bytes] for t in texts for i in range(len(t) - min_bytes + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_bytes + 1):
            if window_counts[text[i : i + min_bytes]] > 1:
                duplicate_mask[i : i + min_bytes] = True
        runs = (
            list(run)
            for is_duplicate, run in groupby(range(len(text)), duplicate_mask.item)
            if is_duplicate
        )
        spans = [(run[0], run[-1] + 1) for run in runs]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return sort_rows(results)


def removed(spark, rows, **kwargs):
    results = remove_repeated_passages(documents(spark, rows), **kwargs).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in results
    )


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.binary(min_size=1, max_size=5), st.integers(1, 90)), max_size=4
    ),
    st.integers(1, 3),
    st.integers(5, 400),
)
def test_concatenated_buckets_equal_suffix_array(runs, copies, bucket_size):
    text = b"".join(pattern * repeats for pattern, repeats in runs) * copies
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    actual = np.concatenate(
        list(sorter.sorted_buckets(np.arange(len(text)), bucket_size))
    )
    assert actual.tolist() == sorted(range(len(text)), key=lambda start: text[start:])


def test_bucket_size_is_bounded_when_suffixes_share_a_prefix():
    sorter = SuffixSorter(np.full(20_000, ord("a"), np.uint8))
    assert max(map(len, sorter.sorted_buckets(np.arange(20_000), 1000))) < 2000


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    rng = random.Random(0)
    passage, inner_passage, split_passage = (
        random_text(rng, 60)[:200] for _ in range(3)
    )
    too_short = random_text(rng, 60)[:199]
    long_text = random_text(rng, 60_000)
    duplicate_text = random_text(rng, 50, "äöüß")
    rows = [
        (1, None),
        (2, ""),
        (3, f"1{passage}2"),
        (4, f"3{passage}4"),
        (5, f"1{too_short}2"),
        (6, f"3{too_short}4"),
        (7, f"1{inner_passage}2{inner_passage}3"),
        (8, "x" * 200),
        (9, "y" * 201),
        (10, split_passage[:100]),
        (11, split_passage[100:]),
        (12, split_passage),
        (13, duplicate_text),
        (13, duplicate_text),
        (None, f"é{passage}{inner_passage}è"),
        (None, f"É{passage}5"),
        (3, long_text),
        (14, long_text[65_400:65_900] + "6" + long_text[-300:]),
    ]
    actual = removed(spark, rows)
    assert actual == brute_force_dedup(rows, 200)
    assert (4, 202, [(1, 201)], b"34") in actual


@pytest.mark.parametrize("min_bytes", [12, 200])
def test_skewed_anchors_are_split_without_missing_duplicates(
    spark, configure, min_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(min_bytes)
    shared_passage = random_text(rng, 50)
    rows = [
        (
            n,
            f"{random_text(rng, 30, 'ab')}{shared_passage}{random_text(rng, 30, 'abc')}",
        )
        for n in range(150)
    ]
    rows += [
        (n, f"{random_text(rng, 9)}{'ho ' * rng.randint(3, 120)}{n}")
        for n in range(150, 200)
    ]
    actual = removed(spark, rows, min_bytes=min_bytes, shard_bytes=20 * min_bytes + 400)
    assert actual == brute_force_dedup(rows, min_bytes)


def test_empty_input_returns_no_rows(spark):
    assert removed(spark, []) == []
