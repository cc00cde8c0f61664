import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from celltide.operators.intervals import HOUR_BUCKETS, Intervals
from tests.support import at, make_df, sort_rows, collect_sorted

_rng = random.Random(5)
INTERVALS = [
    *(
        ("hot", at(start), at(start + _rng.choice([0, 30, 60, 200])), i % 7)
        for i, start in enumerate(_rng.choices(range(0, 600, 30), k=25))
    ),
    ("open", at(90), datetime(2099, 1, 1), 10),
    ("open", at(60), at(120, microseconds=1), 11),
    ("open", at(90), at(90, hours=HOUR_BUCKETS), 12),
    ("broken", at(120), at(60), 13),
    ("broken", None, at(60), 14),
    (None, at(0), at(600), 15),
]
TIMES = [
    *(
        at(minutes, microseconds=offset)
        for minutes in range(0, 700, 30)
        for offset in (-1, 0, 1)
    ),
    *(
        at(minutes, hours=cycle * HOUR_BUCKETS)
        for minutes in (80, 90, 100)
        for cycle in (-1, 1)
    ),
    None,
]
POINTS = [
    (key, time) for key in ("hot", "open", "broken", "idle", None) for time in TIMES
]


def find_covering_owners(key, time):
    return [
        owner
        for k, start, end, owner in INTERVALS
        if k == key and None not in (key, time, start) and start <= time <= end
    ]


@pytest.fixture
def intervals(spark):
    df = make_df(
        spark,
        "key string, start timestamp_ntz, end timestamp_ntz, owner int",
        INTERVALS,
    )
    return Intervals(df, "key", "start", "end")


@pytest.fixture
def points(spark):
    return make_df(spark, "key string, time timestamp_ntz", POINTS)


def test_range_join_matches_points_to_covering_intervals(intervals, points, any_size):
    expected = [
        (*point, owner) for point in POINTS for owner in find_covering_owners(*point)
    ]
    assert collect_sorted(
        intervals.pairs(points, "time"), "key", "time", "owner"
    ) == sort_rows(expected)


def test_annotate_returns_one_row_per_point(intervals, points, any_size):
    annotated = intervals.annotate(
        points, "time", n=(F.sum, F.lit(1)), top=(F.max, F.col("owner"))
    )
    expected = [
        (
            *p,
            len(find_covering_owners(*p)) or None,
            max(find_covering_owners(*p), default=None),
        )
        for p in POINTS
    ]
    assert collect_sorted(annotated) == sort_rows(expected)


def test_annotate_scales_to_thousands_of_open_ended_intervals(spark):
    interval_rows = [
        ("open", at(minutes), datetime(2099, 1, 1)) for minutes in range(5000)
    ]
    intervals_df = make_df(
        spark, "key string, start timestamp_ntz, end timestamp_ntz", interval_rows
    )
    point_rows = [("open", at(minutes)) for minutes in (0, 4095, 1e6)]
    points_df = make_df(spark, "key string, time timestamp_ntz", point_rows)
    annotated = Intervals(intervals_df, "key", "start", "end").annotate(
        points_df, "time", n=(F.sum, F.lit(1))
    )
    assert collect_sorted(annotated, "n") == [(1,), (4096,), (5000,)]


def test_partial_aggregates_sum_to_covered_point_counts(intervals, points):
    partials_df = intervals.partial_aggregates(points, "time", n=F.count("*"))
    expected = Counter(
        owner for point in POINTS for owner in find_covering_owners(*point)
    )
    assert dict(collect_sorted(partials_df.groupBy("owner").sum("n"))) == expected


def test_without_overlaps_matches_each_point_once_per_owner(intervals, points):
    pairs = intervals.without_overlaps("owner").pairs(points, "time")
    expected = {
        (*point, owner) for point in POINTS for owner in find_covering_owners(*point)
    }
    assert collect_sorted(pairs, "key", "time", "owner") == sort_rows(expected)
