"""Range joins between points in time and closed intervals with the same key.

A join on the key alone would compare every point of a hot key with all of its intervals. Instead,
intervals are split at hour boundaries and each point is joined only to the segments in its hour
bucket. Buckets are numbered modulo ``HOUR_BUCKETS``, so an interval that stays open for decades
yields at most that many segments; the exact range condition filters out bucket collisions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltide.functions.clock import HOUR, one_microsecond, period_index, period_start
from celltide.operators.joins import join_dimension
from celltide.operators.ordered import RunningAggregate
from celltide.storage.scratch import materialize

HOUR_BUCKETS = 1024


@dataclass(frozen=True)
class Intervals:
    """Time intervals per ``key``, from ``start`` to ``end`` inclusive.

    Rows with a null in any of the three columns, or that end before they start, are ignored.
    """

    rows: DataFrame
    key: str
    start: str
    end: str

    def pairs(self, points: DataFrame, time: str) -> DataFrame:
        """Inner join each point to the intervals that contain it. ``points`` may be a stream."""
        return self._match(points, time, self._pieces(), "inner").drop("_from", "_hour")

    def annotate(
        self, points: DataFrame, time: str, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add to each point aggregates over the intervals that contain it, or null if none do.

        The aggregates are computed once per time segment in which no interval starts or ends. A
        point matches at most one segment, so overlapping intervals never duplicate rows.
        """
        segments = (
            replace(self, rows=self._timeline(aggregates))
            ._pieces()
            .drop(self.start, self.end)
        )
        return self._match(points, time, segments, "left").drop("_from", "_hour")

    def partial_aggregates(
        self, points: DataFrame, time: str, **aggregates: Column
    ) -> DataFrame:
        """Return interval rows with partial aggregates over disjoint subsets of their points.

        The caller merges the partial results. Points are pre-aggregated before the join to the
        intervals, so each is processed once regardless of how many intervals overlap.
        """
        partials = (
            self._match(points, time, self._stretches(self._pieces()), "inner")
            .groupBy(self.key, "_hour", "_from")
            .agg(
                F.min(time).alias("_sample_time"),
                *(value.alias(name) for name, value in aggregates.items()),
            )
        )
        return self.pairs(partials.drop("_hour", "_from"), "_sample_time").drop(
            "_sample_time"
        )

    def without_overlaps(self, owner_col: str) -> "Intervals":
        """Trim overlaps within each key and ``owner_col``, preserving the total time covered."""
        preceding = (
            Window.partitionBy(self.key, owner_col)
            .orderBy(self.start, self.end)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        trimmed_start = F.greatest(
            self.start, F.max(self.end).over(preceding) + one_microsecond()
        )
        deduplicated = (
            self._proper().select(self.key, owner_col, self.start, self.end).distinct()
        )
        return replace(self, rows=deduplicated.withColumn(self.start, trimmed_start))

    def _proper(self) -> DataFrame:
        return self.rows.filter(
            F.isnotnull(self.key) & (F.col(self.start) <= F.col(self.end))
        )

    def _timeline(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """Return the disjoint segments covered by each key's intervals, with their aggregates.

        This uses a segment tree whose leaves are the segments between sorted interval boundaries.
        Each interval contributes its values to the O(log n) nodes that span it, and each segment
        aggregates those of its ancestors. So n intervals cost O(n log n) regardless of overlap.
        """
        key = self.key
        values = {name: value for name, (_, value) in aggregates.items()}
        agg_exprs = [
            agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()
        ]
        endpoints = F.array(self.start, F.col(self.end) + one_microsecond()).alias(
            "_ends"
        )
        intervals = (
            self._proper().withColumns(values).groupBy(key, endpoints).agg(*agg_exprs)
        )
        key_window = Window.partitionBy(key).orderBy("_border")
        boundaries = intervals.withColumn("_border", F.explode("_ends")).withColumns(
            {
                "_leaf": F.dense_rank().over(key_window),
                "_next": F.lead("_border").over(key_window),
            }
        )
        interval_window = Window.partitionBy(key, "_ends")
        boundaries = boundaries.withColumn(
            "_end_leaf", F.max("_leaf").over(interval_window)
        )

        # A tree node spans the leaves whose index, shifted right by the node's level, equals its own.
        levels = F.explode(F.sequence(F.lit(0), F.length(F.bin("_end_leaf"))))
        left = F.expr("shiftright(_leaf - 1, _level) + 1")
        right = F.expr("_end_leaf >> _level")
        # At each level, emit the ancestor of the segment that starts here, plus the leftmost and
        # rightmost nodes of the interval that starts here if their parents extend beyond it.
        node_ids = F.array(
            F.when(F.col("_border") < F.col("_next"), F.expr("_leaf >> _level")),
            F.when((left < right) & (left % 2 == 1), left),
            F.when((left < right) & (right % 2 == 1), right - 1),
        )
        nodes = (
            boundaries.withColumn("_level", levels)
            .select("*", F.posexplode(node_ids).alias("_role", "_node"))
            .dropna(subset="_node")
        )

        is_update = F.col("_role") > 0
        node_window = Window.partitionBy(key, "_level", "_node")
        node_aggs = {
            name: agg_fn(F.when(is_update, F.col(name)))
            for name, (agg_fn, _) in aggregates.items()
        }
        node_aggs["_covered"] = F.max(is_update)
        nodes = nodes.withColumns(
            {name: agg.over(node_window) for name, agg in node_aggs.items()}
        )
        segment_end = (F.col("_next") - one_microsecond()).alias(self.end)
        ancestors = nodes.filter(~is_update & F.col("_covered"))
        return ancestors.groupBy(
            key, F.col("_border").alias(self.start), segment_end
        ).agg(*agg_exprs)

    def _pieces(self) -> DataFrame:
        """Explode each interval into one row per hour bucket, valid for ``[_from, _until)``."""
        first_hour = period_index(self.start, HOUR)
        last_hour = period_index(self.end, HOUR)
        hour = F.col("_hour")
        fits_buckets = last_hour - first_hour < HOUR_BUCKETS
        hour_start = F.when(fits_buckets, period_start(hour, HOUR))
        hour_end = F.when(fits_buckets, period_start(hour + 1, HOUR))
        hours = F.sequence(
            first_hour, F.least(last_hour, first_hour + (HOUR_BUCKETS - 1))
        )
        return (
            self._proper()
            .withColumn("_hour", F.explode(hours))
            .withColumns(
                {
                    "_from": F.greatest(self.start, hour_start),
                    "_until": F.least(F.col(self.end) + one_microsecond(), hour_end),
                    "_hour": F.pmod(hour, F.lit(HOUR_BUCKETS)),
                }
            )
        )

    def _stretches(self, segments: DataFrame) -> DataFrame:
        """Return the disjoint ranges between consecutive segment boundaries per key and hour."""
        boundaries = segments.select(
            self.key, "_hour", F.explode(F.array("_from", "_until")).alias("_from")
        )
        next_boundary = F.lead("_from").over(
            Window.partitionBy(self.key, "_hour").orderBy("_from")
        )
        return (
            boundaries.distinct()
            .withColumn("_until", next_boundary)
            .dropna(subset="_until")
        )

    def _match(
        self, points: DataFrame, time: str, segments: DataFrame, how: str
    ) -> DataFrame:
        timestamp = F.col(time)
        return join_dimension(
            points.withColumn(
                "_hour", F.pmod(period_index(timestamp, HOUR), F.lit(HOUR_BUCKETS))
            ),
            materialize(segments, "intervals"),
            [self.key, "_hour"],
            how,
            salt_by=time,
            condition=(F.col("_from") <= timestamp) & (timestamp < F.col("_until")),
        ).drop("_until")
