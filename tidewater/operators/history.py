"""Versions of accounts with the time in which each was valid, and changes taken back by actor.

A version is a stretch of edits in which the tracked fields of an account stay the same. Both
neighbours of an edit and its number are found per chunk of the edit sequence, so an account
that is edited very often spreads over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import changed, ts_literal
from tidewater.operators.audit import IMAGES_SQL, AUDIT_CHANGES_SQL, CURRENT_USERS_SQL, TRACKED
from tidewater.operators.sequence import DEFAULT_CHUNK, FIRST_SEQ, next_row_and_count, previous_row

HISTORY_COLUMNS = ["id", "version", *TRACKED, "valid_from", "valid_to"]


def account_history(users: DataFrame, edits: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every version of every account, HISTORY_COLUMNS, from the starting table and its change feed.

    Versions of an id are numbered from 1. A row of the starting table is valid from null on, an
    open version until null. A deletion closes a version and opens none; an insertion after it opens
    the next. Edits that change no tracked field add nothing.
    """
    start = F.lit(FIRST_SEQ).cast("long").alias("edit_id"), F.lit("I").alias("op"), F.lit(None).cast("timestamp").alias("changed_at")
    images = users.select("id", *start, *TRACKED).unionByName(edits.select("id", "edit_id", "op", "changed_at", *TRACKED))
    images = previous_row(images, "id", "edit_id", ["op", *TRACKED], "old", chunk)
    gone, was_gone = F.col("op") == "D", F.col("old").isNull() | (F.col("old.op") == "D")
    differs = F.exists(F.array(*(changed(f, f"old.{f}") for f in TRACKED)), lambda x: x)
    borders = images.where(F.when(gone, ~was_gone).otherwise(was_gone | differs)).drop("old")
    numbered = next_row_and_count(borders, "id", "edit_id", ["changed_at"], ~gone, "next", "version", chunk)
    return numbered.where(~gone).select("id", F.col("version").cast("int").alias("version"), *TRACKED, F.col("changed_at").alias("valid_from"), F.col("next.changed_at").alias("valid_to"))


def accounts_as_of(history: DataFrame, moment: str | dt.datetime) -> DataFrame:
    """The accounts as they stood at ``moment``: id and tracked fields. An edit counts from its own time on."""
    at = ts_literal(moment)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("id", *TRACKED)


def latest_series(audit_log: DataFrame, actor: str) -> DataFrame:
    """What ``actor`` changed last: ``user_id``, ``field_changed``, ``old_value`` and ``new_value``.

    One row per account and field whose last change is the actor's. The old value is that before
    the actor's latest unbroken series of changes, the new value that after it.
    """
    keys, own = ["user_id", "field_changed"], F.col("changed_by").eqNullSafe(F.lit(actor))
    last = audit_log.groupBy(*keys).agg(F.max("edit_id").alias("_last"), F.max(F.when(~own, F.col("edit_id"))).alias("_other"))
    last = last.where("_other is null or _other < _last").select(*keys, "_other")
    series = audit_log.where(own).join(last, keys).where("_other is null or edit_id > _other")
    ends = series.groupBy(*keys).agg(F.min_by(F.struct("old_value"), "edit_id").alias("_from"), F.max_by(F.struct("new_value"), "edit_id").alias("_to"))
    return ends.select(*keys, "_from.old_value", "_to.new_value")


def undo_changes(accounts: DataFrame, series: DataFrame) -> DataFrame:
    """``accounts`` with the old value of each row of ``series`` in fields that still hold its new value."""
    values = F.struct("new_value", "old_value")
    by_user = series.groupBy(F.col("user_id").alias("id")).agg(*(F.max(F.when(F.col("field_changed") == f, values)).alias(f"_{f}") for f in TRACKED))

    def restored(f: str):
        held = F.col(f"_{f}").isNotNull() & F.col(f).eqNullSafe(F.col(f"_{f}.new_value"))
        return F.when(held, F.col(f"_{f}.old_value")).otherwise(F.col(f)).alias(f)

    return accounts.join(by_user, "id", "left").select(*(restored(c) if c in TRACKED else F.col(c) for c in accounts.columns))


# DuckDB statements of the history queries.
ACCOUNT_HISTORY_SQL = f"""
WITH seq AS (
    SELECT *, lag(src) OVER w AS old_src, lag(op) OVER w AS old_op, lag(name) OVER w AS old_name, lag(email) OVER w AS old_email, lag(role) OVER w AS old_role
    FROM ({IMAGES_SQL}) WINDOW w AS (PARTITION BY id ORDER BY src, edit_id)
), borders AS (
    SELECT *, op IS DISTINCT FROM 'D' AS opens FROM seq
    WHERE CASE WHEN op = 'D' THEN old_src IS NOT NULL AND old_op IS DISTINCT FROM 'D'
               ELSE old_src IS NULL OR old_op = 'D' OR old_name IS DISTINCT FROM name OR old_email IS DISTINCT FROM email OR old_role IS DISTINCT FROM role END
), numbered AS (
    SELECT *, lead(changed_at) OVER w AS valid_to, sum(CAST(opens AS INTEGER)) OVER w AS version
    FROM borders WINDOW w AS (PARTITION BY id ORDER BY src, edit_id)
)
SELECT id, CAST(version AS INTEGER) AS version, name, email, role, changed_at AS valid_from, valid_to FROM numbered WHERE opens
"""

UNDO_ACCOUNT_CHANGES_SQL = f"""
WITH log AS ({AUDIT_CHANGES_SQL}),
marked AS (
    SELECT *, max(CASE WHEN changed_by <> 'etl_loader' THEN edit_id END) OVER (PARTITION BY user_id, field_changed) AS other FROM log
), series AS (
    SELECT user_id, field_changed, arg_min(struct_pack(v := old_value), edit_id).v AS old_value, arg_max(struct_pack(v := new_value), edit_id).v AS new_value
    FROM marked WHERE other IS NULL OR edit_id > other GROUP BY ALL
)
SELECT c.id,
       CASE WHEN n.user_id IS NOT NULL AND c.name IS NOT DISTINCT FROM n.new_value THEN n.old_value ELSE c.name END AS name,
       CASE WHEN e.user_id IS NOT NULL AND c.email IS NOT DISTINCT FROM e.new_value THEN e.old_value ELSE c.email END AS email,
       CASE WHEN r.user_id IS NOT NULL AND c.role IS NOT DISTINCT FROM r.new_value THEN r.old_value ELSE c.role END AS role,
       c.updated_at
FROM ({CURRENT_USERS_SQL}) c
LEFT JOIN series n ON n.user_id = c.id AND n.field_changed = 'name'
LEFT JOIN series e ON e.user_id = c.id AND e.field_changed = 'email'
LEFT JOIN series r ON r.user_id = c.id AND r.field_changed = 'role'
"""
