"""Activity over sliding windows of days, and one profile per account over all sources.

Distinct users of a trailing window are counted without copying a user's day into every window
that holds it. Each user's days become stretches in which the window holds the user: a stretch
adds one where it begins and takes one away where it ends, and the running sum over the days is
the number of users.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["user_id", "has_account", "role", "registration_date", "first_date", "last_event_time", "total_points", "total_actions"]


def trailing_active_users(events: DataFrame, days: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Per day with events: the distinct users of that day and the ``days - 1`` calendar days before it.

    One column ``active_<n>_days`` for each window. Events without a time are ignored; a day whose
    events have no user id has its row. Users' days are made distinct on the map side, so a very
    active account sends one row a day. The last window sees one row for each calendar day.
    """
    dated = events.where(F.col("event_time").isNotNull()).select(F.to_date("event_time").alias("event_date"), "user_id").distinct()
    following = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    seen = dated.withColumn("next", following).withColumn("user", F.col("user_id").isNotNull().cast("long"))

    def change(date, window, step):
        """A row of changes at ``date``: by ``step`` for the given window, or for all if it is None."""
        own = [(F.col("user") * step if window in (None, n) else F.lit(0).cast("long")).alias(f"active_{n}_days") for n in days]
        return F.struct(date.alias("event_date"), F.lit(window is None).alias("has_events"), *own)

    ends = [change(F.least(F.col("next"), F.date_add("event_date", n)), n, -1) for n in days]
    changes = seen.select(F.explode(F.array(change(F.col("event_date"), None, 1), *ends)).alias("c")).select("c.*")
    by_day = changes.groupBy("event_date").agg(F.max("has_events").alias("has_events"), *(F.sum(f"active_{n}_days").alias(f"active_{n}_days") for n in days))
    upto = Window.orderBy("event_date")
    totals = by_day.select("event_date", "has_events", *(F.sum(f"active_{n}_days").over(upto).alias(f"active_{n}_days") for n in days))
    return totals.where("has_events").drop("has_events")


def account_profiles(accounts: DataFrame, events: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per id of the account table, the raw events or the event documents: PROFILE_COLUMNS.

    The sources are reduced together: each gives rows with its own fields filled, and one grouping
    by id, partly done before the shuffle, merges them. Events without a time and documents
    without a user id are left out; repeated events count again.
    """
    parts = [
        accounts.select(F.col("id").alias("user_id"), F.lit(True).alias("has_account"), "role"),
        events.where(F.col("event_time").isNotNull()).select(
            "user_id", F.to_date("event_time").alias("first_date"), F.col("event_time").alias("last_event_time"),
            F.coalesce("points_spent", F.lit(0)).cast("long").alias("total_points"), F.lit(1).cast("long").alias("total_actions"),
        ),
        docs.where(F.col("user_id").isNotNull()).select(
            "user_id", F.col("user_info.registration_date").alias("registration_date"), F.col("event_time").alias("last_event_time"),
        ),
    ]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("user_id").agg(
        F.coalesce(F.max("has_account"), F.lit(False)).alias("has_account"),
        F.max("role").alias("role"),
        F.min("registration_date").alias("registration_date"),
        F.min("first_date").alias("first_date"),
        F.max("last_event_time").alias("last_event_time"),
        F.coalesce(F.sum("total_points"), F.lit(0)).cast("long").alias("total_points"),
        F.coalesce(F.sum("total_actions"), F.lit(0)).cast("long").alias("total_actions"),
    )
    return merged.select(*PROFILE_COLUMNS)


# DuckDB statements of the activity queries.
TRAILING_ACTIVE_USERS_SQL = """
WITH days AS (SELECT DISTINCT CAST(timezone('UTC', event_time) AS DATE) AS day, user_id FROM user_events WHERE event_time IS NOT NULL)
SELECT d.day AS event_date,
       (SELECT count(DISTINCT user_id) FROM days o WHERE o.day BETWEEN d.day - 6 AND d.day) AS active_7_days,
       (SELECT count(DISTINCT user_id) FROM days o WHERE o.day BETWEEN d.day - 29 AND d.day) AS active_30_days
FROM (SELECT DISTINCT day FROM days) d
"""

_ACCOUNTS = """
SELECT id, role FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY edit_id DESC) AS rn FROM app_user_edits)
WHERE rn = 1 AND op <> 'D'
UNION ALL SELECT id, role FROM app_users WHERE id NOT IN (SELECT id FROM app_user_edits)
"""

ACCOUNT_PROFILES_SQL = f"""
WITH a AS ({_ACCOUNTS}),
e AS (SELECT user_id, min(CAST(timezone('UTC', event_time) AS DATE)) AS first_date, max(event_time) AS last_event,
             CAST(coalesce(sum(points_spent), 0) AS BIGINT) AS points, count(*) AS actions
      FROM user_events WHERE event_time IS NOT NULL GROUP BY user_id),
d AS (SELECT user_id, min(user_info.registration_date) AS registered, max(event_time) AS last_event
      FROM event_docs WHERE user_id IS NOT NULL GROUP BY user_id),
ids AS (SELECT id FROM a UNION SELECT user_id FROM e UNION SELECT user_id FROM d)
SELECT ids.id AS user_id, a.id IS NOT NULL AS has_account, a.role, d.registered AS registration_date, e.first_date,
       greatest(e.last_event, d.last_event) AS last_event_time, coalesce(e.points, 0) AS total_points, coalesce(e.actions, 0) AS total_actions
FROM ids LEFT JOIN a ON a.id = ids.id LEFT JOIN e ON e.user_id = ids.id LEFT JOIN d ON d.user_id = ids.id
"""
