"""Field-level change audit of the account table.

Tracked fields are ``name``, ``email`` and ``role``; ``updated_at`` is not tracked. A value
changed when exactly one side is null or both are non-null and differ (exact text comparison).
Inserts, deletes and updates that change nothing log nothing.

The change feed holds one row image per edit. The old image of an update is the image of the
same account's previous edit (any op), else the account's row in the starting snapshot. It is
found with ``sequence.previous_row``, which stays balanced when one account is edited very often.
The per-field rows come from ``inline`` over a filtered array of (field, old, new) structs, so
one edit expands to 0-3 rows inside the same task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import changed, ts_literal
from tidewater.operators.sequence import FIRST_SEQ, previous_row

TRACKED = ["name", "email", "role"]
ACCOUNT_COLUMNS = ["id", "name", "email", "role", "updated_at"]
AUDIT_COLUMNS = ["edit_id", "user_id", "changed_at", "changed_by", "field_changed", "old_value", "new_value"]
LOG_COLUMNS = ["id", "user_id", "changed_at", "changed_by", "field_changed", "old_value", "new_value"]


def field_changes(old: str, new: str, fields: list[str] = TRACKED) -> Column:
    """Array of (field_changed, old_value, new_value) for the tracked fields that differ between two structs."""
    candidates = F.array(
        *[
            F.struct(
                F.lit(f).alias("field_changed"),
                F.col(f"{old}.{f}").cast("string").alias("old_value"),
                F.col(f"{new}.{f}").cast("string").alias("new_value"),
            )
            for f in fields
        ]
    )
    return F.filter(candidates, lambda s: changed(s["old_value"], s["new_value"]))


def with_old_images(users: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits with struct ``old``: the tracked fields before each edit (null when the account is unknown)."""
    base = users.select(
        "id",
        F.lit(FIRST_SEQ).cast("long").alias("edit_id"),
        F.lit(None).cast("string").alias("op"),
        *TRACKED,
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("string").alias("changed_by"),
    )
    feed = edits.select("id", "edit_id", "op", *TRACKED, "changed_at", "changed_by")
    return previous_row(base.unionByName(feed), "id", "edit_id", TRACKED, out="old").where(
        F.col("edit_id") != F.lit(FIRST_SEQ)
    )


def audit_changes(users: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per changed tracked field of each update: AUDIT_COLUMNS."""
    imaged = with_old_images(users, edits)
    return audit_rows_from_images(imaged)


def audit_rows_from_images(imaged: DataFrame) -> DataFrame:
    """Audit rows from edits that already carry their ``old`` image struct."""
    updates = imaged.where((F.col("op") == F.lit("U")) & F.col("old").isNotNull()).withColumn(
        "new", F.struct(*[F.col(f) for f in TRACKED])
    )
    return updates.select(
        "edit_id",
        F.col("id").alias("user_id"),
        "changed_at",
        "changed_by",
        F.inline(field_changes("old", "new")),
    ).select(*AUDIT_COLUMNS)


def latest_images(edits: DataFrame) -> DataFrame:
    """The last edit of every account: (id, op, name, email, role, updated_at, edit_id).

    ``max_by`` folds an often-edited account map-side, before the shuffle.
    """
    image = F.struct("edit_id", "op", *TRACKED, "updated_at")
    return edits.groupBy("id").agg(F.max_by(image, F.col("edit_id")).alias("_last")).select("id", "_last.*")


def current_users(users: DataFrame, edits: DataFrame) -> DataFrame:
    """The account table after the whole change feed: last image unless deleted; untouched rows kept."""
    last = latest_images(edits)
    present = last.where(F.col("op") != F.lit("D")).select(*ACCOUNT_COLUMNS)
    untouched = users.join(last.select("id"), "id", "left_anti").select(*ACCOUNT_COLUMNS)
    return present.unionByName(untouched)


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per id present in both snapshots, one row per tracked field whose value differs."""
    o = old.select("id", F.struct(*TRACKED).alias("o"))
    n = new.select("id", F.struct(*TRACKED).alias("n"))
    return o.join(n, "id").select(F.col("id").alias("user_id"), F.inline(field_changes("o", "n")))


def update_where(df: DataFrame, set_column: str, set_value, where_column: str, where_value) -> DataFrame:
    """Set ``set_column`` on rows whose ``where_column`` equals ``where_value`` exactly; others unchanged."""
    hit = F.coalesce(F.col(where_column) == F.lit(where_value), F.lit(False))
    return df.withColumn(set_column, F.when(hit, F.lit(set_value)).otherwise(F.col(set_column)))


def update_audit_rows(
    old: DataFrame,
    set_column: str,
    set_value,
    where_column: str,
    where_value,
    changed_at: str | dt.datetime,
    changed_by: str | None = None,
) -> DataFrame:
    """Audit rows (without ``id``) for the rows an ``update_where`` actually changes.

    Rows are stamped with one run time ``changed_at`` and the acting user ``changed_by``
    (by default the Spark session's current user).
    """
    hit = F.coalesce(F.col(where_column) == F.lit(where_value), F.lit(False))
    new_value = F.lit(set_value).cast("string")
    actor = F.current_user() if changed_by is None else F.lit(changed_by)
    return old.where(hit & changed(F.col(set_column).cast("string"), new_value)).select(
        F.col("id").alias("user_id"),
        ts_literal(changed_at).alias("changed_at"),
        actor.alias("changed_by"),
        F.lit(set_column).alias("field_changed"),
        F.col(set_column).cast("string").alias("old_value"),
        new_value.alias("new_value"),
    )


def changed_between(audit: DataFrame, start: dt.datetime, end: dt.datetime, start_inclusive: bool = False) -> DataFrame:
    """Audit rows with ``start < changed_at < end`` (``start <= ...`` when ``start_inclusive``)."""
    lower = F.col("changed_at") >= ts_literal(start) if start_inclusive else F.col("changed_at") > ts_literal(start)
    return audit.where(lower & (F.col("changed_at") < ts_literal(end)))


def export_window(run_date: dt.date, window: str = "two_days") -> tuple[dt.datetime, dt.datetime, bool]:
    """(start, end, start_inclusive) of an export run on ``run_date``.

    ``two_days``: strictly between midnight two days before and midnight of the run date (daily
    files overlap by a day). ``yesterday``: the day before the run date, half-open.
    """
    end = dt.datetime.combine(run_date, dt.time())
    if window == "two_days":
        return end - dt.timedelta(days=2), end, False
    if window == "yesterday":
        return end - dt.timedelta(days=1), end, True
    raise ValueError(f"unknown export window {window!r}")


def recent_rows(log: DataFrame, k: int = 5, time_col: str = "changed_at", key_col: str = "id") -> DataFrame:
    """The ``k`` newest rows of a log table (null time first, ties by key) with their rank 1..k.

    A per-partition top-k followed by one merge of at most k rows per partition; the rank is
    numbered over those k rows only.
    """
    order = [F.col(time_col).desc_nulls_first(), F.col(key_col).asc_nulls_last()]
    top = log.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *log.columns)


IMAGES_SQL = """
    SELECT id, 0 AS src, CAST(NULL AS BIGINT) AS edit_id, CAST(NULL AS VARCHAR) AS op, name, email, role,
           CAST(NULL AS TIMESTAMPTZ) AS changed_at, CAST(NULL AS VARCHAR) AS changed_by
    FROM app_users
    UNION ALL
    SELECT id, 1, edit_id, op, name, email, role, changed_at, changed_by FROM app_user_edits
"""

# DuckDB statements of the audit queries.
AUDIT_CHANGES_SQL = f"""
WITH imgs AS ({IMAGES_SQL}),
seq AS (
    SELECT *, lag(name) OVER w AS old_name, lag(email) OVER w AS old_email, lag(role) OVER w AS old_role,
           lag(src) OVER w AS prev_src
    FROM imgs WINDOW w AS (PARTITION BY id ORDER BY src, edit_id)
), upd AS (SELECT * FROM seq WHERE op = 'U' AND prev_src IS NOT NULL)
SELECT edit_id, id AS user_id, changed_at, changed_by, 'name' AS field_changed, old_name AS old_value, name AS new_value
FROM upd WHERE old_name IS DISTINCT FROM name
UNION ALL
SELECT edit_id, id, changed_at, changed_by, 'email', old_email, email FROM upd WHERE old_email IS DISTINCT FROM email
UNION ALL
SELECT edit_id, id, changed_at, changed_by, 'role', old_role, role FROM upd WHERE old_role IS DISTINCT FROM role
"""

CURRENT_USERS_SQL = """
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY edit_id DESC) AS rn FROM app_user_edits)
    WHERE rn = 1
)
SELECT id, name, email, role, updated_at FROM latest WHERE op <> 'D'
UNION ALL
SELECT id, name, email, role, updated_at FROM app_users WHERE id NOT IN (SELECT id FROM app_user_edits)
"""

AUDIT_SNAPSHOT_DIFF_SQL = f"""
WITH cur AS ({CURRENT_USERS_SQL}),
j AS (SELECT u.id, u.name AS o_name, u.email AS o_email, u.role AS o_role, c.name, c.email, c.role
      FROM app_users u JOIN cur c ON u.id = c.id)
SELECT id AS user_id, 'name' AS field_changed, o_name AS old_value, name AS new_value FROM j WHERE o_name IS DISTINCT FROM name
UNION ALL SELECT id, 'email', o_email, email FROM j WHERE o_email IS DISTINCT FROM email
UNION ALL SELECT id, 'role', o_role, role FROM j WHERE o_role IS DISTINCT FROM role
"""

UPDATE_WHERE_SQL = """
SELECT id, CASE WHEN role = 'DA' THEN 'INSERT_name' ELSE name END AS name, email, role, updated_at FROM app_users
"""

AUDIT_EXPORT_SQL = """
SELECT * FROM users_audit
WHERE changed_at > TIMESTAMPTZ '2025-06-13 00:00:00+00' AND changed_at < TIMESTAMPTZ '2025-06-15 00:00:00+00'
"""

AUDIT_EXPORT_YESTERDAY_SQL = """
SELECT * FROM users_audit
WHERE changed_at >= TIMESTAMPTZ '2025-06-14 00:00:00+00' AND changed_at < TIMESTAMPTZ '2025-06-15 00:00:00+00'
"""

RECENT_AUDIT_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY changed_at DESC NULLS FIRST, id) AS INTEGER) AS rank, *
FROM users_audit ORDER BY changed_at DESC NULLS FIRST, id LIMIT 5
"""
