"""Radio network business rules: status flags, identifiers and the planned load profile."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltide.functions.numeric import clamp
from celltide.schemas import AVAILABILITY, LOAD

SATURATED_LOAD = 80
SECTORS_PER_SITE = 3
RULE_SETS = ("schema", "batch", "stream")

# Planned peak load in percent by venue type.
PLANNED_LOAD = {
    "Dense Urban": 62.0,
    "Urban": 45.0,
    "Special Venue": 40.0,
    "Suburban": 28.0,
}
DEFAULT_PLANNED_LOAD = 12.0
# Traffic relative to midweek, keyed by day of week: Sunday, Monday, Friday and Saturday.
WEEKDAY_FACTOR = {1: 0.72, 2: 0.88, 6: 0.88, 7: 0.72}


def status_flags(rule_set: str) -> dict[str, Column]:
    """Return the ``is_outage`` and ``is_saturated`` expressions for one of the three rule sets.

    ``schema`` is the documented definition, ``batch`` applies to file loads and ``stream`` to
    tower readings. A null input gives false under ``stream`` and null under the others.
    """
    availability = F.col(AVAILABILITY)
    load = F.col(LOAD)
    if rule_set == "schema":
        outage, saturated = availability == 0, load == 100
    elif rule_set == "batch":
        outage = availability < 100
        saturated = load >= SATURATED_LOAD
    elif rule_set == "stream":
        outage = F.coalesce(availability < 95, F.lit(False))
        saturated = F.coalesce(load > 85, F.lit(False))
    else:
        raise ValueError(f"unknown rule set {rule_set!r}; choose one of {RULE_SETS}")
    return {"is_outage": outage, "is_saturated": saturated}


def is_cell_id(text: Column) -> Column:
    """Check whether ``text`` is uppercase ``CELL`` followed only by digits."""
    return text.rlike(r"\ACELL[0-9]+\z")


def controller_id(cell_id: Column) -> Column:
    """Derive the site controller id from the first number in a cell id; null if there is none."""
    digits = F.nullif(F.regexp_extract(cell_id, "[0-9]+", 0), F.lit(""))
    site = F.floor(digits.try_cast("decimal(32, 0)") / SECTORS_PER_SITE).cast("string")
    site = F.coalesce(site, _long_division(digits, SECTORS_PER_SITE))
    return F.concat(F.lit("ENB"), F.repeat(F.lit("0"), 5 - F.length(site)), site)


def round_to_nearest_ten(count: Column) -> Column:
    """Round a 32-bit count to the nearest multiple of ten, with ties away from zero.

    Values that would overflow a 32-bit integer when rounded become null.
    """
    return F.round(count.cast("long"), -1).try_cast("int")


def planned_load(venue_type: Column, time: Column) -> Column:
    """Return the planned load in percent for a venue type, hour and day of week."""
    base_load = _lookup(venue_type, PLANNED_LOAD, DEFAULT_PLANNED_LOAD)
    hour_factor = 0.55 + 0.45 * F.sin(math.pi * (F.hour(time) - 4) / 20)
    day_factor = _lookup(F.dayofweek(time), WEEKDAY_FACTOR, 1.0)
    return F.round(clamp(base_load * hour_factor * day_factor, 0.1, 100.0), 2)


def velocity_and_acceleration(
    current: Column, recent: Column, older: Column
) -> dict[str, Column]:
    """Return the first (``velocity``) and second (``acceleration``) differences of three values."""
    current, recent, older = (
        value.cast("double") for value in (current, recent, older)
    )
    velocity = current - recent
    return {"velocity": velocity, "acceleration": velocity - (recent - older)}


def _lookup(key: Column, mapping: Mapping[object, float], default: float) -> Column:
    matches = (F.when(key == name, value) for name, value in mapping.items())
    return F.coalesce(*matches, F.lit(default))


def _long_division(digits: Column, divisor: int) -> Column:
    """Return the integer quotient, as a string, of a number too large for a decimal type."""

    def divide_step(acc: Column, digit: Column) -> Column:
        dividend = 10 * acc.rest + digit.cast("int")
        quotient = F.concat(acc.quotient, F.floor(dividend / divisor).cast("string"))
        return F.struct(quotient.alias("quotient"), (dividend % divisor).alias("rest"))

    initial = F.struct(F.lit("").alias("quotient"), F.lit(0).alias("rest"))
    return F.ltrim(
        F.aggregate(F.split(digits, ""), initial, divide_step).quotient, F.lit("0")
    )
