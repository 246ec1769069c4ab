"""Inactive-user detection and archival over the event document collection.

A document is one event with a copy of the user's profile (``user_info``). A user is inactive at
``as_of`` when, among the documents registered strictly before ``as_of - 30 days``, their latest
event is strictly before ``as_of - 14 days``. The registration filter runs before grouping, so a
recent document without a profile does not protect its user.

Archival moves *every* document of the inactive users (semi join) and keeps the rest (anti
join); the user set is a DataFrame that is never collected, and both joins are planned by
Spark (broadcast only when adaptive execution measures the user set as small).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import date_label, ts_literal
from tidewater.operators.expiry import parse_time

DOC_COLUMNS = ["_id", "user_id", "event_type", "event_time", "user_info"]
REGISTERED_DAYS = 30
IDLE_DAYS = 14


def cutoffs(as_of: str | dt.datetime, registered_days: int = REGISTERED_DAYS, idle_days: int = IDLE_DAYS) -> tuple[dt.datetime, dt.datetime]:
    """(registration cutoff, activity cutoff); the time of day of ``as_of`` is kept."""
    t = parse_time(as_of)
    return t - dt.timedelta(days=registered_days), t - dt.timedelta(days=idle_days)


def inactive_users(docs: DataFrame, as_of: str | dt.datetime, registered_days: int = REGISTERED_DAYS, idle_days: int = IDLE_DAYS) -> DataFrame:
    """(user_id, max_event_time, registration_date) of users inactive at ``as_of``."""
    c_reg, c_idle = cutoffs(as_of, registered_days, idle_days)
    return (
        docs.where(F.col("user_id").isNotNull() & (F.col("user_info.registration_date") < ts_literal(c_reg)))
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("max_event_time"),
            F.min("user_info.registration_date").alias("registration_date"),
        )
        .where(F.col("max_event_time") < ts_literal(c_idle))
    )


def stale_events(docs: DataFrame, as_of: str | dt.datetime, registered_days: int = REGISTERED_DAYS, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Per-document rule: user_id of every document registered before the cutoff whose own event is old.

    Repeats are kept and users who are still active elsewhere appear too, so this list never
    decides archival; ``inactive_users`` does.
    """
    c_reg, c_idle = cutoffs(as_of, registered_days, idle_days)
    return docs.where(
        (F.col("user_info.registration_date") < ts_literal(c_reg)) & (F.col("event_time") < ts_literal(c_idle))
    ).select("user_id")


def user_last_seen(docs: DataFrame) -> DataFrame:
    """Latest event time and earliest registration date per user, with no date filter."""
    return (
        docs.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("last_event_time"),
            F.min("user_info.registration_date").alias("registration_date"),
        )
    )


def archive_report(users: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """One row: run date, number of archived users and their ids ascending (an empty list when none).

    The id list is a single value by definition of the report; for very large runs readers
    should take ids from the archive collection instead.
    """
    ids = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return ids.agg(
        F.count(F.lit(1)).alias("archived_users_count"),
        F.sort_array(F.collect_list("user_id")).alias("archived_user_ids"),
    ).select(date_label(ts_literal(parse_time(as_of))).alias("date"), "archived_users_count", "archived_user_ids")


def documents_of(docs: DataFrame, users: DataFrame) -> DataFrame:
    """All documents whose user_id is in ``users``."""
    return docs.join(users.select("user_id"), "user_id", "left_semi").select(*docs.columns)


def documents_not_of(docs: DataFrame, users: DataFrame) -> DataFrame:
    """All documents whose user_id is not in ``users`` (documents without a user_id stay)."""
    return docs.join(users.select("user_id"), "user_id", "left_anti").select(*docs.columns)


def count_documents(docs: DataFrame, event_type: str = "purchase") -> DataFrame:
    """One row: all documents, and those whose event_type equals ``event_type`` exactly."""
    return docs.agg(
        F.count(F.lit(1)).alias("total_documents"),
        F.count(F.when(F.col("event_type") == F.lit(event_type), F.lit(1))).alias("matching_documents"),
    )


def first_documents(docs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` documents with the smallest _id (a per-partition top-n, then one merge)."""
    return docs.orderBy("_id").limit(n)


_CUT_30 = "TIMESTAMPTZ '2025-06-01 00:00:00+00'"
_CUT_14 = "TIMESTAMPTZ '2025-06-17 00:00:00+00'"

# DuckDB statements of the document queries at the default run time 2025-07-01 00:00:00 UTC.
INACTIVE_USERS_SQL = f"""
SELECT user_id, max(event_time) AS max_event_time, min(user_info.registration_date) AS registration_date
FROM event_docs
WHERE user_id IS NOT NULL AND user_info.registration_date < {_CUT_30}
GROUP BY user_id
HAVING max(event_time) < {_CUT_14}
"""

STALE_EVENTS_SQL = f"""
SELECT user_id FROM event_docs
WHERE user_info.registration_date < {_CUT_30} AND event_time < {_CUT_14}
"""

USER_LAST_SEEN_SQL = """
SELECT user_id, max(event_time) AS last_event_time, min(user_info.registration_date) AS registration_date
FROM event_docs WHERE user_id IS NOT NULL GROUP BY user_id
"""

ARCHIVE_REPORT_SQL = f"""
WITH u AS ({INACTIVE_USERS_SQL})
SELECT '2025-07-01' AS date, CAST(count(*) AS BIGINT) AS archived_users_count,
       coalesce(list_sort(list(user_id)), []::BIGINT[]) AS archived_user_ids
FROM u
"""

ARCHIVED_DOCUMENTS_SQL = f"""
SELECT * FROM event_docs WHERE user_id IN (SELECT user_id FROM ({INACTIVE_USERS_SQL}))
"""

LIVE_DOCUMENTS_SQL = f"""
SELECT * FROM event_docs
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM ({INACTIVE_USERS_SQL}))
"""

COUNT_DOCUMENTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_documents,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS matching_documents
FROM event_docs
"""

FIRST_N_DOCUMENTS_SQL = """
SELECT * FROM event_docs ORDER BY _id LIMIT 5
"""

EVENT_DOCS_SQL = """
SELECT * FROM event_docs
"""
