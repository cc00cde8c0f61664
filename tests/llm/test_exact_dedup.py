import hashlib

import pytest
from pyspark.sql import functions as F

from celltide.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.support import documents
from tests.support import sort_rows, get_physical_plan, collect_sorted

LONG_TEXT = "long text " * 200_000
ROWS = [
    (5, "a b"),
    (3, "a \t\r\n b"),
    (4, "a\x0bb"),
    (6, " a b"),
    (7, "A b"),
    (8, "a\u00a0b"),
    (9, None),
    (10, ""),
    (11, "twice"),
    (11, "twice"),
    (None, "twice"),
    (None, "no id"),
    (None, "no id"),
    (12, LONG_TEXT),
    (13, LONG_TEXT),
    (14, LONG_TEXT + "!"),
]
EXPECTED = [
    (5, 3, 3, False),
    (3, 3, 3, True),
    (4, 3, 3, False),
    (6, 6, 1, True),
    (7, 7, 1, True),
    (8, 8, 1, True),
    (9, 9, 2, True),
    (10, 9, 2, False),
    (11, 11, 3, True),
    (11, 11, 3, False),
    (None, 11, 3, False),
    (None, None, 2, True),
    (None, None, 2, False),
    (12, 12, 2, True),
    (13, 12, 2, False),
    (14, 14, 1, True),
]


def colliding_digest(content):
    return (F.length(content) % 2).cast("string")


@pytest.mark.parametrize("digest", [sha256, colliding_digest])
def test_groups_by_content_despite_hash_collisions(spark, any_size, digest):
    result_df = find_exact_duplicates(documents(spark, ROWS), salts=2, digest=digest)
    assert collect_sorted(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == sort_rows(EXPECTED)


def test_hashes_normalized_text_without_python_udfs(spark):
    result_df = find_exact_duplicates(documents(spark, [(1, "\n é  b")]))
    assert collect_sorted(result_df, "digest") == [
        (hashlib.sha256(" é b".encode()).hexdigest(),)
    ]
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        row
        for row, expected_result in zip(ROWS, EXPECTED, strict=True)
        if expected_result[-1]
    ]
    assert collect_sorted(deduplicated_df, "doc_id", "text", "kept") == sort_rows(
        (*r, "extra kept") for r in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
