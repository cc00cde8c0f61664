import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from celltide.operators.joins import join_dimension
from celltide.operators.merge import upsert_rows
from celltide.operators.skew import BLOCK_ROWS_CONFIG_KEY
from tests.support import make_df, get_physical_plan, collect_sorted


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share a hot key, a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    return spark.range(3000).selectExpr(key_expr, "id")


@pytest.fixture
def dimension(spark):
    return make_df(
        spark, "key string, label string", [("hot", "h"), ("4", "x"), (None, "never")]
    )


@pytest.mark.parametrize("salt_by", ["id", None])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_dimension_matches_native_join(facts, dimension, how, salt_by, any_size):
    joined = join_dimension(facts, dimension, ["key"], how, salt_by=salt_by)
    assert collect_sorted(joined) == collect_sorted(facts.join(dimension, "key", how))


def test_dimension_is_broadcast_only_within_threshold(facts, dimension, configure):
    assert "Broadcast" in get_physical_plan(
        join_dimension(facts, dimension, ["key"], salt_by="id")
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "10b")
    assert "Broadcast" not in get_physical_plan(
        join_dimension(facts, dimension, ["key"], salt_by="id")
    )


def test_salting_spreads_hot_and_null_keys_across_partitions(
    facts, dimension, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    configure(BLOCK_ROWS_CONFIG_KEY, 100)
    joined = join_dimension(facts, dimension, ["key"], "left", salt_by="id")
    assert (
        max(
            n_rows
            for _, n_rows in collect_sorted(
                joined.groupBy(F.spark_partition_id()).count()
            )
        )
        < 600
    )


def test_upsert_updates_listed_columns_and_inserts_new_keys(spark):
    schema = "id string, name string, size int"
    target = make_df(spark, schema, [("a", "old", 1), ("a", "old", 1), ("b", "old", 2)])
    source = make_df(spark, schema, [("a", "new", None), ("c", "new", 3)])
    assert collect_sorted(upsert_rows(target, source, "id", ["size"])) == [
        ("a", "old", None),
        ("a", "old", None),
        ("b", "old", 2),
        ("c", "new", 3),
    ]
    with pytest.raises(SparkRuntimeException, match="repeats a value of id"):
        upsert_rows(source, target, "id", ["size"]).collect()
