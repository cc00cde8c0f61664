"""Exact deduplication that avoids data skew when one text makes up much of the corpus."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltide.llm.frames import (
    doc_id,
    doc_key,
    select_documents,
    store,
    materialize_with_metrics,
    text_or_empty,
)
from celltide.operators.joins import join_dimension

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs_df: DataFrame, salts: int = 256, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group documents whose texts are equal after collapsing each whitespace run to one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id),
    ``group_size``, ``kept``, ``digest`` of the normalized text, and ``doc_key``.

    The digest is only a partitioning and join key. Full texts are compared at every stage, so the
    groups are correct even with hash collisions.

    Null texts are treated as empty, and empty texts are duplicates of each other. Duplicate rows
    each count, and exactly one row per group is kept even if its smallest id is not unique. Null
    ids sort last, so ``keep_id`` is null only if every id in the group is null. Empty input returns
    no rows.
    """
    content = F.regexp_replace(
        text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "
    ).alias("content")
    hashed_df = docs_df.select(doc_id(), doc_key(), content).withColumn(
        "digest", digest(F.col("content"))
    )
    groups_df, metrics = materialize_with_metrics(
        _aggregate_by_text(hashed_df, salts),
        "copy-groups",
        collisions=F.count("colliding_content"),
    )

    # If there are no hash collisions, the digest identifies the group and the text can be dropped.
    join_condition = None
    if metrics.collisions:
        join_condition = F.col("content") == F.coalesce("colliding_content", "content")
    else:
        hashed_df = store(hashed_df.drop("content"), "digests")
    members_df = join_dimension(
        hashed_df, groups_df, ["digest"], salt_by="doc_id", condition=join_condition
    )
    return _with_keep_flag(members_df, salts).select(
        "doc_id", "keep_id", "group_size", "kept", "digest", "doc_key"
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    return select_documents(
        docs_df, find_exact_duplicates(docs_df).filter("kept"), doc_key()
    )


def _aggregate_by_text(hashed_df: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct text, retaining the text only if its digest collides.

    All rows of an input partition share a salt, so the map-side phase of the first aggregation
    deduplicates each partition before the shuffle. Its final phase merges the partitions that share
    a salt, and the second aggregation merges the at most ``salts`` partial results for each text.
    """
    salted_df = hashed_df.withColumn("salt", F.spark_partition_id() % salts)
    partial_df = salted_df.groupBy("digest", "salt", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    groups_df = (
        partial_df.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    digest_window = Window.partitionBy("digest").orderBy("content")
    texts_per_digest = F.count("*").over(
        digest_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return groups_df.select(
        "digest",
        "keep_id",
        "group_size",
        F.row_number().over(digest_window).alias("variant"),
        F.when(texts_per_digest > 1, F.col("content")).alias("colliding_content"),
    )


def _with_keep_flag(members_df: DataFrame, salts: int) -> DataFrame:
    """Flag one row per group whose id is ``keep_id``: pick one per salt, then one of those."""
    partition_keys = ["digest", "variant", "doc_id", "salt"]
    is_first = (
        F.row_number().over(Window.partitionBy(partition_keys).orderBy("doc_key")) == 1
    )
    return (
        members_df.withColumn("salt", F.spark_partition_id() % salts)
        # Otherwise the window would reuse the join's partitioning, leaving each group in one task.
        .repartition(*partition_keys)
        .withColumn("salt", F.when(~is_first, F.col("salt")))
        .withColumn(
            "kept", is_first & F.isnull("salt") & F.equal_null("doc_id", "keep_id")
        )
    )
