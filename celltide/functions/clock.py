"""Arithmetic on zone-less UTC timestamps that never consults the session time zone.

``date_trunc``, ``date_format`` and casts to ``timestamp`` all pass through the session zone and
shift times that fall into one of its daylight-saving gaps, so the plans use these instead.
"""

import math
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in seconds.
MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """A timestamp literal. A naive ``value`` is taken as UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def utc_now() -> Column:
    """The time of this call, so that every row and every retry sees the same value."""
    return timestamp_literal(datetime.now(UTC))


def add_seconds(time: Column, seconds: Column | int) -> Column:
    """``time`` moved by a whole number of seconds, which may be negative."""
    return time + F.lit(seconds).cast("interval second")


def epoch_seconds(time: Column | str) -> Column:
    """Seconds since 1970, rounded down. ``unix_timestamp`` alone rounds earlier times up."""
    time = F.col(time) if isinstance(time, str) else time
    almost_a_second = F.expr("INTERVAL '0.999999' SECOND")
    return F.unix_timestamp(
        F.when(time < timestamp_literal(_EPOCH), time - almost_a_second).otherwise(time)
    )


def from_epoch_seconds(seconds: Column | int) -> Column:
    """The inverse of :func:`epoch_seconds`."""
    return add_seconds(timestamp_literal(_EPOCH), seconds)


def epoch_micros(time: Column) -> Column:
    """Microseconds since 1970."""
    return ((time - timestamp_literal(_EPOCH)).cast("decimal(18, 6)") * 1_000_000).cast(
        "long"
    )


def period_index(time: Column | str, seconds: Column | int) -> Column:
    """Number of the clock-aligned period of the given length that holds ``time``."""
    return F.floor(epoch_seconds(time) / seconds)


def period_start(index: Column, seconds: int) -> Column:
    """First instant of the period that :func:`period_index` numbers ``index``."""
    return from_epoch_seconds(index * seconds)


def floor_time(time: Column | str, seconds: int) -> Column:
    """Start of the clock-aligned period of the given length that holds ``time``."""
    return period_start(period_index(time, seconds), seconds)


def to_instant(time: Column | str) -> Column:
    """The whole second of ``time`` as the zoned type that watermarks require."""
    return F.timestamp_seconds(epoch_seconds(time))


def from_instant(instant: Column | str) -> Column:
    """A zoned timestamp as zone-less UTC."""
    return timestamp_literal(_EPOCH) + F.unix_micros(instant) * one_microsecond()


def one_microsecond() -> Column:
    """The smallest step between two timestamps."""
    return F.expr("INTERVAL '0.000001' SECOND")


def minutes_between(earlier: Column, later: Column) -> Column:
    """Fractional minutes from ``earlier`` to ``later``, exact to the microsecond."""
    return (later - earlier).cast("decimal(18, 6)").cast("double") / MINUTE


def to_local(time: Column | str, zone: str) -> Column:
    """What a wall clock in ``zone`` shows at the UTC ``time``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), time)


def month_label(time: Column) -> Column:
    """``yyyy-MM`` of ``time``."""
    return F.date_format(time.cast("date"), "yyyy-MM")


def format_iso_timestamp(time: Column) -> Column:
    """ISO 8601 text of ``time``, with a fraction only where it has one."""
    return F.translate(time.cast("string"), " ", "T")


def hour_angle(time: Column | str) -> Column:
    """The whole hour of ``time`` as an angle on a 24-hour dial."""
    return F.hour(time) * math.tau / 24


def weekday_angle(time: Column | str) -> Column:
    """The weekday of ``time``, Sunday being 1, as an angle on a seven-day dial."""
    return F.dayofweek(time) * math.tau / 7
