"""Calendar expressions over dates and wall-clock timestamps.

All results are built from Spark built-ins, so they stay inside whole-stage
codegen.  Timestamps are ``timestamp_ntz`` (wall clock, UTC); none of these
expressions depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchlens.functions.util import col

# Units understood by `boundaries_crossed` and `unit_index`.
UNITS = ("microsecond", "millisecond", "second", "minute", "hour", "day", "week", "month", "quarter", "year")


def wall_clock(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal holding exactly this wall-clock time.

    Built from text, so neither the Python process's nor the session's time
    zone shifts it (a plain ``F.lit(datetime)`` is read in local time).
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def epoch_micros(c) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, without time zones."""
    return F.timestamp_diff("MICROSECOND", wall_clock(dt.datetime(1970, 1, 1)),
                            col(c).cast("timestamp_ntz"))


def parse_day(c) -> Column:
    """A ``yyyyMMdd`` integer (or text) as a date; NULL when it is no real calendar day."""
    text = col(c).cast("string")
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def month_start(c) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(col(c), "month")


def week_start(c) -> Column:
    """Midnight of the Sunday on or before the value, as ``timestamp_ntz``."""
    d = F.to_date(col(c))
    return F.date_sub(d, F.dayofweek(d) - 1).cast("timestamp_ntz")


def start_of(unit: str, c) -> Column:
    """Start of the period containing the value, as ``timestamp_ntz``.

    Weeks start on Sunday.  Sub-day units cut the time of day.
    """
    unit = unit.lower()
    ts = col(c).cast("timestamp_ntz")
    day = F.to_date(ts)
    if unit == "week":
        return week_start(ts)
    if unit == "day":
        return day.cast("timestamp_ntz")
    if unit in ("month", "quarter", "year"):
        return F.trunc(day, unit).cast("timestamp_ntz")
    if unit == "hour":
        secs = F.hour(ts) * 3600
    elif unit == "minute":
        secs = F.hour(ts) * 3600 + F.minute(ts) * 60
    elif unit == "second":
        secs = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    else:
        raise ValueError(f"unknown unit {unit!r}; expected one of {UNITS}")
    return F.timestamp_add("SECOND", secs, day.cast("timestamp_ntz"))


def add_units(unit: str, n, c) -> Column:
    """Add ``n`` units (n may be a column).  Months and years clamp to the month's end."""
    return F.timestamp_add(unit.upper(), col(n) if not isinstance(n, int) else F.lit(n), col(c))


def period_end(unit: str, c) -> Column:
    """Last date of the month, quarter or year holding the value."""
    months = {"month": 1, "quarter": 3, "year": 12}
    unit = unit.lower()
    if unit not in months:
        raise ValueError(f"period_end takes month, quarter or year, not {unit!r}")
    return F.date_sub(F.add_months(F.trunc(F.to_date(col(c)), unit), months[unit]), 1)


def unit_index(unit: str, c) -> Column:
    """Number of whole ``unit`` periods from the epoch to the period holding the value.

    Computed from the wall-clock fields, so the difference of two indexes is the
    number of unit boundaries crossed between them.
    """
    unit = unit.lower()
    ts = col(c)
    day = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    if unit == "microsecond":
        return epoch_micros(ts)
    if unit == "millisecond":
        return ((epoch_micros(ts) - F.pmod(epoch_micros(ts), F.lit(1000))) / 1000).cast("long")
    if unit == "day":
        return day
    if unit == "week":
        # 1970-01-04 is the first Sunday after the epoch (day 3).
        return F.floor((day - 3) / 7).cast("long")
    if unit == "hour":
        return day * 24 + F.hour(ts)
    if unit == "minute":
        return day * 1440 + F.hour(ts) * 60 + F.minute(ts)
    if unit == "second":
        return day * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    if unit == "month":
        return (F.year(ts) * 12 + F.month(ts) - 1).cast("long")
    if unit == "quarter":
        return (F.year(ts) * 4 + F.quarter(ts) - 1).cast("long")
    if unit == "year":
        return F.year(ts).cast("long")
    raise ValueError(f"unknown unit {unit!r}; expected one of {UNITS}")


def boundaries_crossed(unit: str, first, second) -> Column:
    """Signed count of ``unit`` boundaries crossed going from ``first`` to ``second``.

    Both sides are cut to the start of their unit before counting, so one
    microsecond across midnight counts one day, hour, minute and second.
    """
    return (unit_index(unit, second) - unit_index(unit, first)).cast("long")
