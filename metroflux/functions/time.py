"""Time expressions: durations, calendar parts, epoch conversion and time grains.

Naive local wall-clock times are ``TIMESTAMP_NTZ``; every expression here is independent of the
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/New_York"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_literal(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from a date, datetime or ISO text, independent of any zone."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def seconds_between(start, end) -> Column:
    """``end - start`` in fractional seconds (may be negative)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(1e6)


def minutes_between(start, end) -> Column:
    """``end - start`` in fractional minutes (may be negative)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(6e7)


def weekday_monday0(ts) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_c(ts))


def is_weekend(ts) -> Column:
    return weekday_monday0(ts) >= F.lit(5)


def epoch_to_utc_ntz(epoch_seconds) -> Column:
    """Epoch seconds to the UTC wall-clock time as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", _c(epoch_seconds), _epoch_ntz())


def epoch_to_local(epoch_seconds, zone: str = LOCAL_ZONE) -> Column:
    """Epoch seconds to the naive local wall-clock time in ``zone``.

    1730611800 and 1730615400 are both 2024-11-03 01:30:00 in New York (the repeated hour).
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch_to_utc_ntz(epoch_seconds))


def epoch_with_offset(epoch_seconds, offset_hours: float) -> Column:
    """Epoch seconds to UTC wall-clock time shifted by a fixed number of hours."""
    micros = _c(epoch_seconds).cast("long") * F.lit(1_000_000) + F.lit(int(round(offset_hours * 3_600_000_000)))
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def ntz_to_epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 of a naive timestamp, read as UTC wall clock."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), _c(ts))


def floor_to_grain(ts, grain: str) -> Column:
    """Floor a naive timestamp to a dashboard time grain (ISO 8601 duration names).

    Supported: PT1S, PT5S, PT30S, PT1M, PT5M, PT10M, PT15M, PT30M, PT1H, PT6H, P1D, P1W (week
    starting Monday), P1M, P3M, P1Y, plus the week anchors ``1969-12-28T00:00:00Z/P1W`` (week
    starting Sunday), ``P1W/1970-01-03T00:00:00Z`` (week ending Saturday),
    ``P1W/1970-01-04T00:00:00Z`` (week ending Sunday).
    """
    ts = _c(ts)
    trunc = {"P1D": "DAY", "P1W": "WEEK", "P1M": "MONTH", "P3M": "QUARTER", "P1Y": "YEAR",
             "PT1H": "HOUR", "PT1M": "MINUTE", "PT1S": "SECOND"}
    if grain in trunc:
        # date_trunc keeps TIMESTAMP_NTZ input as TIMESTAMP_NTZ only through this cast.
        return F.date_trunc(trunc[grain], ts).cast("timestamp_ntz")
    step_seconds = {"PT5S": 5, "PT30S": 30, "PT5M": 300, "PT10M": 600, "PT15M": 900,
                    "PT30M": 1800, "PT6H": 21600}
    if grain in step_seconds:
        step = step_seconds[grain]
        secs = ntz_to_epoch_seconds(ts)
        floored = secs - F.pmod(secs, F.lit(step))
        return F.timestamp_add("SECOND", floored, _epoch_ntz())
    day = F.date_trunc("DAY", ts).cast("timestamp_ntz")
    if grain == "1969-12-28T00:00:00Z/P1W":  # week starting Sunday
        return F.timestamp_add("DAY", -F.pmod(F.dayofweek(ts) - F.lit(1), F.lit(7)), day)
    if grain == "P1W/1970-01-03T00:00:00Z":  # week ending Saturday: label is the Saturday
        return F.timestamp_add("DAY", F.pmod(F.lit(7) - F.dayofweek(ts), F.lit(7)), day)
    if grain == "P1W/1970-01-04T00:00:00Z":  # week ending Sunday: label is the Sunday
        return F.timestamp_add("DAY", F.lit(6) - weekday_monday0(ts), day)
    raise ValueError(f"unknown time grain {grain!r}")


def calendar_labels(ts) -> dict[str, Column]:
    """Year, English day name and a Weekday/Weekend label of a timestamp."""
    ts = _c(ts)
    return {"year": F.year(ts), "day_name": F.date_format(ts, "EEEE"),
            "day_type": F.when(is_weekend(ts), F.lit("Weekend")).otherwise(F.lit("Weekday"))}
