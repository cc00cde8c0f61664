from datetime import datetime, timedelta, timezone

import pytest

from celltide.functions import clock
from celltide.functions.clock import timestamp_literal


def value(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    "start",
    [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30),
        datetime(1969, 12, 31, 23, 45),
    ],
    ids=["skipped by the session zone", "repeated by the session zone", "before 1970"],
)
def test_timestamp_arithmetic_ignores_session_time_zone(spark, start):
    timestamp = start + timedelta(minutes=14, seconds=59, microseconds=999_999)
    micros = (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    round_tripped = clock.from_instant(clock.to_instant(timestamp_literal(timestamp)))
    assert (
        value(spark, clock.floor_time(timestamp_literal(timestamp), clock.QUARTER_HOUR))
        == start
    )
    assert value(spark, clock.epoch_micros(timestamp_literal(timestamp))) == micros
    assert value(spark, round_tripped) == timestamp.replace(microsecond=0)
    assert (
        value(spark, clock.format_iso_timestamp(timestamp_literal(timestamp)))
        == timestamp.isoformat()
    )


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    noon_utc_plus_2 = datetime(2025, 11, 2, 12, tzinfo=timezone(timedelta(hours=2)))
    assert value(spark, timestamp_literal(noon_utc_plus_2)) == datetime(2025, 11, 2, 10)


def test_local_time_follows_daylight_saving(spark):
    for utc_hour in (8, 9):
        local_time = clock.to_local(
            timestamp_literal(datetime(2025, 11, 2, utc_hour, 30)),
            "America/Los_Angeles",
        )
        assert value(spark, local_time) == datetime(2025, 11, 2, 1, 30)
