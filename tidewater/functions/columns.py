"""Column expressions shared by the jobs: calendar dates, day shifts, epoch times, percent text.

All are built-in Spark expressions, so they stay inside whole-stage code generation. Dates and
times are UTC; the session time zone must be UTC (see ``tidewater.session``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(_col(ts))


def shift_days(ts: ColumnOrName, days: int) -> Column:
    """A timestamp moved by whole days (negative moves back); time of day is kept."""
    return _col(ts) + F.make_dt_interval(F.lit(days))


def shift_date(d: ColumnOrName, days: int) -> Column:
    """A date moved by whole days."""
    return F.date_add(_col(d), days)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar days from ``start`` to ``end`` (positive when ``end`` is later)."""
    return F.datediff(_col(end), _col(start))


def date_label(d: ColumnOrName) -> Column:
    """ISO ``yyyy-MM-dd`` text of a date or timestamp."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def percent_label(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``100 * numerator / denominator`` rounded half-to-even to two places, as text with ``%``.

    The shortest form is kept: ``100%``, ``12.5%``, ``33.33%``, ``0%``; 1 of 32 is ``3.12%``.
    Division by zero gives null.
    """
    pct = F.try_divide(_col(numerator).cast("double") * F.lit(100.0), _col(denominator).cast("double"))
    rounded = F.rint(pct * F.lit(100.0)) / F.lit(100.0)
    text = F.regexp_replace(F.format_string("%.2f", rounded), r"\.?0+$", "")
    return F.concat(text, F.lit("%"))


def to_epoch_seconds(ts: ColumnOrName) -> Column:
    """Timestamp to fractional epoch seconds (double), exact to the microsecond."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def from_epoch_micros_rounded(seconds: ColumnOrName) -> Column:
    """Epoch seconds (decimal or double) to a timestamp rounded to the nearest microsecond."""
    micros = F.round(_col(seconds).cast("decimal(38,9)") * F.lit(1_000_000), 0).cast("long")
    return F.timestamp_micros(micros)


def from_epoch_whole_seconds(seconds: ColumnOrName) -> Column:
    """Epoch seconds to a timestamp with the fraction cut off (floor)."""
    return F.timestamp_seconds(F.floor(_col(seconds).cast("decimal(38,9)")).cast("long"))


def ts_literal(value: str | dt.datetime) -> Column:
    """A UTC timestamp literal from ISO text or a datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))


def date_literal(value: str | dt.date) -> Column:
    """A date literal from ISO text or a date."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def changed(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Null-safe inequality: null vs value differs, null vs null does not."""
    return ~_col(old).eqNullSafe(_col(new))
