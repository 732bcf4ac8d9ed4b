"""Timestamp literals and conversions for zone-less wall-clock columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The moment the tracking tables describe; jobs and reports default to it.
DEFAULT_AS_OF = "2026-02-16 19:00:00"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())


def to_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal, folded to a constant so filters push down."""
    return F.lit(to_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())


def date_lit(value: str | dt.date | dt.datetime) -> Column:
    d = to_datetime(value).date()
    return F.lit(d.isoformat()).cast(T.DateType())


def instant_from_ntz(col: Column) -> Column:
    """Reads a wall-clock time as if it were UTC, as an instant (for watermarks and windows).

    Built from the zone-free date and time fields, so the session zone (and its
    daylight-saving jumps) never shifts the result.
    """
    return F.make_timestamp(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col),
        F.date_part(F.lit("SECOND"), col), F.lit("UTC"),
    )


def ntz_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock time, independent of the session zone."""
    return F.unix_micros(instant_from_ntz(col))


def ntz_from_instant(col: Column) -> Column:
    """Inverse of :func:`instant_from_ntz`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), _epoch_ntz())


def wall_clock(day_and_hour: Column, minute: Column, second: Column) -> Column:
    """A wall-clock time built from fields, so that the session zone never shifts it."""
    c = day_and_hour
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), minute, second)


def trunc_second(col: Column) -> Column:
    return wall_clock(col, F.minute(col), F.second(col))
