"""Daily rollups of the activity feed and their storable, mergeable partial state.

The rollup gives, per (event_date, event_type): distinct users, points spent and actions.
``event_type`` is grouped as stored, so case and spaces make separate groups.

Two kinds of partial state can be stored and merged later without the raw rows:

* users - one row per (batch, day, type, user) with that user's partial points and actions; exact,
  and no row grows with the number of users.
* sketch - per key, one HyperLogLog sketch of fixed size (``hll_sketch_agg`` with ``lg_k``).
  With the default lg_k of 14 the relative standard error is about 0.8%.

Both keep exact point sums and row counts. A state row may carry a ``batch_id`` so that replays
replace their own rows and compaction can record the highest batch folded in.

Every aggregate here is computed partially on the map side before the shuffle, so one very
active account adds only its own row per key, never its raw rows, to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["event_date", "event_type"]
ROLLUP_COLUMNS = ["event_date", "event_type", "unique_users", "total_points", "total_actions"]
DEFAULT_LG_K = 14
USER_STATE_SCHEMA = "batch_id long, event_date date, event_type string, user_id long, points long, actions long"


def dated_events(events: DataFrame) -> DataFrame:
    """Events with a time, reduced to the columns the rollup needs, plus their UTC event_date."""
    return events.where(F.col("event_time").isNotNull()).select(
        F.to_date("event_time").alias("event_date"),
        "event_type",
        "user_id",
        "points_spent",
        *[c for c in ("batch_id",) if c in events.columns],
    )


def daily_rollup(events: DataFrame) -> DataFrame:
    """Exact rollup straight from raw events."""
    return (
        dated_events(events)
        .groupBy(*KEYS)
        .agg(
            F.count_distinct("user_id").alias("unique_users"),
            F.coalesce(F.sum("points_spent"), F.lit(0)).cast("long").alias("total_points"),
            F.count(F.lit(1)).alias("total_actions"),
        )
        .select(*ROLLUP_COLUMNS)
    )


def approx_daily_users(events: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct users per (event_date, event_type) from one HLL sketch per group."""
    return (
        dated_events(events)
        .groupBy(*KEYS)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("approx_unique_users"))
        .select(*KEYS, "approx_unique_users")
    )


def _batch_keys(df: DataFrame) -> list[str]:
    return (["batch_id"] if "batch_id" in df.columns else []) + KEYS


def rollup_state_sketch(events: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Fixed-size partial state: (batch_id?, event_date, event_type, user_sketch, total_points, total_actions)."""
    e = dated_events(events)
    return e.groupBy(*_batch_keys(e)).agg(
        F.hll_sketch_agg("user_id", lg_k).alias("user_sketch"),
        F.coalesce(F.sum("points_spent"), F.lit(0)).cast("long").alias("total_points"),
        F.count(F.lit(1)).cast("long").alias("total_actions"),
    )


def rollup_state_users(events: DataFrame) -> DataFrame:
    """Per-user partial state: (batch_id?, event_date, event_type, user_id, points, actions)."""
    e = dated_events(events)
    return e.groupBy(*_batch_keys(e), "user_id").agg(
        F.coalesce(F.sum("points_spent"), F.lit(0)).cast("long").alias("points"),
        F.count(F.lit(1)).cast("long").alias("actions"),
    )


def merge_state_users(state: DataFrame) -> DataFrame:
    """Final rollup from per-user partial state: distinct users across batches, summed measures."""
    return (
        state.groupBy(*KEYS)
        .agg(
            F.count_distinct("user_id").alias("unique_users"),
            F.sum("points").cast("long").alias("total_points"),
            F.sum("actions").cast("long").alias("total_actions"),
        )
        .select(*ROLLUP_COLUMNS)
    )


def daily_active_users(state: DataFrame) -> DataFrame:
    """Distinct users per event_date over all event types, from per-user state alone.

    A user active in several types or batches of a day counts once; no raw events are read.
    """
    return state.groupBy("event_date").agg(F.count_distinct("user_id").alias("active_users"))


def merge_state_sketch(state: DataFrame) -> DataFrame:
    """Final rollup from sketch state: estimated distinct users, exact sums and counts."""
    return (
        state.groupBy(*KEYS)
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("user_sketch")).cast("long").alias("unique_users"),
            F.sum("total_points").cast("long").alias("total_points"),
            F.sum("total_actions").cast("long").alias("total_actions"),
        )
        .select(*ROLLUP_COLUMNS)
    )


def highest_batch(state: DataFrame) -> int | None:
    """The highest ``batch_id`` present in a state table (one scalar)."""
    return state.agg(F.max("batch_id")).first()[0]


def compact_state_users(state: DataFrame, folded_upto: int | None) -> DataFrame:
    """Fold per-user state into one row per (event_date, event_type, user_id).

    Every row records ``batch_id`` = ``folded_upto``, the highest batch folded into it, so a
    later merge skips partials at or below it and a replayed batch is not counted twice.
    """
    folded = state.groupBy(*KEYS, "user_id").agg(F.sum("points").alias("points"), F.sum("actions").alias("actions"))
    return folded.select(F.lit(folded_upto).cast("long").alias("batch_id"), *folded.columns)


def live_state(compacted: DataFrame | None, partials: DataFrame, folded_upto: int | None) -> DataFrame:
    """State to merge: the compacted snapshot plus only the partials of batches after ``folded_upto``."""
    if compacted is None or folded_upto is None:
        return partials
    newer = partials.where(F.col("batch_id") > F.lit(folded_upto))
    return compacted.unionByName(newer.select(*compacted.columns))


def login_rollup(logins: DataFrame) -> DataFrame:
    """Distinct usernames and rows per UTC day and event type of the login outbox; rows without a time are ignored."""
    dated = logins.where(F.col("event_time").isNotNull()).withColumn("event_date", F.to_date("event_time"))
    return dated.groupBy(*KEYS).agg(F.count_distinct("username").alias("unique_usernames"), F.count("*").alias("total_actions"))


LOGIN_ROLLUP_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_type, count(DISTINCT username) AS unique_usernames, count(*) AS total_actions
FROM user_logins WHERE event_time IS NOT NULL GROUP BY ALL
"""

# DuckDB statement of the exact daily rollup, used to check every exact rollup variant.
DAILY_ROLLUP_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       event_type,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
       CAST(coalesce(sum(points_spent), 0) AS BIGINT) AS total_points,
       CAST(count(*) AS BIGINT) AS total_actions
FROM user_events
WHERE event_time IS NOT NULL
GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM user_events
WHERE event_time IS NOT NULL
GROUP BY 1
"""

EXPIRE_ROLLUP_SQL = """
SELECT * FROM (
""" + DAILY_ROLLUP_SQL + """
) r
WHERE CAST(r.event_date AS TIMESTAMP) + INTERVAL 180 DAY > TIMESTAMP '2025-10-15 00:00:00'
"""

ROLLUP_RECONCILE_SQL = """
WITH stored AS (
    SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_type,
           CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
           CAST(coalesce(sum(points_spent), 0) AS BIGINT) AS total_points,
           CAST(count(*) AS BIGINT) AS total_actions
    FROM user_events WHERE event_time IS NOT NULL GROUP BY 1, 2
), raw AS (
    SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_type,
           CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
           CAST(coalesce(sum(points_spent), 0) AS BIGINT) AS total_points,
           CAST(count(*) AS BIGINT) AS total_actions
    FROM user_events
    WHERE event_time IS NOT NULL AND event_time + INTERVAL 30 DAY > TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY 1, 2
), s AS (SELECT * FROM stored WHERE event_date >= DATE '2025-06-02'),
   r AS (SELECT * FROM raw WHERE event_date >= DATE '2025-06-02')
SELECT coalesce(s.event_date, r.event_date) AS event_date,
       coalesce(s.event_type, r.event_type) AS event_type,
       s.unique_users AS stored_unique_users, r.unique_users AS raw_unique_users,
       s.total_points AS stored_total_points, r.total_points AS raw_total_points,
       s.total_actions AS stored_total_actions, r.total_actions AS raw_total_actions,
       (s.unique_users IS NOT DISTINCT FROM r.unique_users
        AND s.total_points IS NOT DISTINCT FROM r.total_points
        AND s.total_actions IS NOT DISTINCT FROM r.total_actions) AS matches
FROM s FULL OUTER JOIN r
  ON s.event_date = r.event_date AND s.event_type IS NOT DISTINCT FROM r.event_type
"""


def reconcile(stored: DataFrame, raw: DataFrame, first_day) -> DataFrame:
    """Per (event_date, event_type) on days from ``first_day`` on: both sides' measures and whether they match.

    A group present on one side only gets nulls for the other; ``matches`` compares each pair
    null-safely. Both inputs are one row per key, so the full outer join is between two small
    aggregates.
    """
    measures = ["unique_users", "total_points", "total_actions"]
    day = F.to_date(F.lit(str(first_day)))
    s = stored.where(F.col("event_date") >= day).select(*KEYS, *[F.col(m).alias(f"stored_{m}") for m in measures])
    r = raw.where(F.col("event_date") >= day).select(*[F.col(k).alias(f"r_{k}") for k in KEYS], *[F.col(m).alias(f"raw_{m}") for m in measures])
    cond = (s["event_date"] == r["r_event_date"]) & s["event_type"].eqNullSafe(r["r_event_type"])
    joined = s.join(r, cond, "full")
    matches = None
    for m in measures:
        pair = F.col(f"stored_{m}").eqNullSafe(F.col(f"raw_{m}"))
        matches = pair if matches is None else (matches & pair)
    return joined.select(
        F.coalesce("event_date", "r_event_date").alias("event_date"),
        F.coalesce("event_type", "r_event_type").alias("event_type"),
        "stored_unique_users",
        "raw_unique_users",
        "stored_total_points",
        "raw_total_points",
        "stored_total_actions",
        "raw_total_actions",
        matches.alias("matches"),
    )
