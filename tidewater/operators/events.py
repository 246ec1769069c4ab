"""Validation of raw activity rows before they enter the event store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STORE_COLUMNS = ["user_id", "event_type", "points_spent", "event_time", "ingested_at", "event_date"]
RAW_COLUMNS = ["user_id", "event_type", "points_spent", "event_time", "ingested_at"]


def rejection_reason() -> Column:
    """The first rule a raw event breaks, or null for a valid row."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
        .when(F.col("event_type").isNull(), F.lit("null_event_type"))
        .when(F.col("event_time").isNull(), F.lit("null_event_time"))
        .when(F.col("points_spent") < 0, F.lit("negative_points"))
    )


def invalid() -> Column:
    """True for a row that breaks a rule; written as plain predicates so Parquet scans can use them."""
    return (
        F.col("user_id").isNull()
        | F.col("event_type").isNull()
        | F.col("event_time").isNull()
        | (F.col("points_spent").isNotNull() & (F.col("points_spent") < 0))
    )


def valid_rows() -> Column:
    """True for a row that passes every rule (the exact complement of ``invalid``)."""
    return (
        F.col("user_id").isNotNull()
        & F.col("event_type").isNotNull()
        & F.col("event_time").isNotNull()
        & (F.col("points_spent").isNull() | (F.col("points_spent") >= 0))
    )


def split_valid(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with event_date, rejected rows with a reason). Every input row lands in exactly one.

    Both sides filter with predicates the Parquet scan takes, so the pass for the (few) rejected
    rows skips row groups whose statistics show no nulls and no negative points.
    """
    extra = [c for c in events.columns if c not in RAW_COLUMNS]
    valid = events.where(valid_rows()).select(*RAW_COLUMNS, *extra).withColumn("event_date", F.to_date("event_time"))
    rejected = events.where(invalid()).withColumn("reason", rejection_reason())
    return valid, rejected


# DuckDB statement of the validated store contents (the store keeps repeated rows).
LOADED_EVENTS_SQL = """
SELECT user_id, event_type, points_spent, event_time, ingested_at,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM user_events
WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL
  AND (points_spent IS NULL OR points_spent >= 0)
"""

EXPIRED_EVENTS_SQL = """
SELECT user_id, event_type, points_spent, event_time, ingested_at
FROM user_events
WHERE event_time IS NULL OR event_time + INTERVAL 30 DAY > TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""
