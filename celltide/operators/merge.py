"""``MERGE INTO`` for plain DataFrames."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.operators.quality import assert_rows


def upsert_rows(
    target: DataFrame, source: DataFrame, key: str, update_cols: Collection[str]
) -> DataFrame:
    """Upsert ``source`` into ``target``: set ``update_cols`` on matches and insert the other rows.

    Nulls in the source overwrite existing values, and duplicate target rows are preserved. The job
    fails on duplicate source keys, since the result would be nondeterministic. A left join and an
    anti join are used because adaptive query execution cannot split a hot key in a full outer join.
    """
    changes = source.groupBy(key).agg(
        F.first(F.struct(*target.columns)).alias("_change"), F.count("*").alias("_rows")
    )
    changes = assert_rows(
        changes, F.col("_rows") == 1, f"the merge source repeats a value of {key}"
    )

    def merge_column(name: str) -> Column:
        if name not in update_cols:
            return F.col(name)
        return F.nvl2("_change", f"_change.{name}", name).alias(name)

    updated = target.join(changes, key, "left").select(
        *map(merge_column, target.columns)
    )
    inserted = changes.join(target.select(key).distinct(), key, "left_anti").select(
        "_change.*"
    )
    return updated.unionByName(inserted)
