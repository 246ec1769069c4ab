"""Time-based expiry of raw rows and of daily aggregates.

A row expires when ``time + horizon <= as_of``; it is kept while ``time + horizon > as_of``.
The test is written on the raw column, so on a store partitioned by ``event_date`` a job can add
the equivalent partition predicate (see ``partition_cutoff``) and skip expired partitions whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import ts_literal

RAW_EVENT_DAYS = 30
ROLLUP_DAYS = 180


def parse_time(value: str | dt.datetime) -> dt.datetime:
    """A datetime from ISO text (or the datetime itself)."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def alive(time_col: str, as_of: str | dt.datetime, days: int) -> Column:
    """True while ``time_col + days > as_of``, written as ``time_col > as_of - days``.

    The arithmetic is on the literal, so the comparison reaches the Parquet scan (row groups of
    old rows are skipped by their statistics).
    """
    return F.col(time_col) > ts_literal(parse_time(as_of) - dt.timedelta(days=days))


def expire_rows(df: DataFrame, time_col: str, as_of: str | dt.datetime, days: int = RAW_EVENT_DAYS, keep_null: bool = True) -> DataFrame:
    """Rows still alive at ``as_of``; rows without a time are kept unless ``keep_null`` is False."""
    live = alive(time_col, as_of, days)
    return df.where(F.col(time_col).isNull() | live) if keep_null else df.where(live)


def expire_dates(df: DataFrame, date_col: str, as_of: str | dt.datetime, days: int = ROLLUP_DAYS) -> DataFrame:
    """Daily rows whose date at 00:00:00 UTC plus ``days`` is still after ``as_of``.

    ``date 00:00 + days > as_of`` holds exactly when ``date > (as_of - days).date()``; written
    on the date column, it prunes date partitions and pushes into scans.
    """
    cutoff = (parse_time(as_of) - dt.timedelta(days=days)).date()
    return df.where(F.col(date_col) > F.lit(cutoff))


def partition_cutoff(as_of: str | dt.datetime, days: int) -> dt.date:
    """Earliest event date that can still hold a live row; older date partitions are fully expired."""
    return (parse_time(as_of) - dt.timedelta(days=days)).date()


def first_complete_date(as_of: str | dt.datetime, days: int) -> dt.date:
    """Earliest date all of whose rows are alive: its 00:00:00 + days > as_of."""
    limit = parse_time(as_of) - dt.timedelta(days=days)
    start = limit.date()
    return start if dt.datetime.combine(start, dt.time()) > limit else start + dt.timedelta(days=1)
