"""Audit jobs: change rows from the account feed, the current table, snapshot diffs, exports."""

from __future__ import annotations

import datetime as dt
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import ts_literal
from tidewater.operators import audit, history
from tidewater.operators.sequence import with_dense_ids
from tidewater.plans import storage
from tidewater.session import new_run_dir
from tidewater.sources.tables import SCHEMAS, read_table

DEFAULT_RUN_DATE = dt.date(2025, 6, 15)

# CSV settings under which every value reads back as written: quotes doubled inside quoted
# values, no trimming of leading or trailing spaces, line breaks kept inside quotes, times to the
# microsecond. A null is written as an unquoted empty field and an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "app_users"), read_table(spark, data_dir, "app_user_edits")


def audit_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows of every update in the change feed, appended to an audit log table."""
    users, edits = _inputs(spark, data_dir)
    path = storage.append_rows(audit.audit_changes(users, edits), new_run_dir(spark, "audit_log"))
    return spark.read.parquet(path).select(*audit.AUDIT_COLUMNS)


def current_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account table after the change feed, written as a new snapshot."""
    users, edits = _inputs(spark, data_dir)
    path = storage.write_snapshot(audit.current_users(users, edits), new_run_dir(spark, "accounts"))
    return spark.read.schema(SCHEMAS["app_users"]).parquet(path)


def snapshot_diff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field differences between the starting account table and the table after the feed."""
    users, edits = _inputs(spark, data_dir)
    return audit.snapshot_diff(users, audit.current_users(users, edits))


def account_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every account with the time in which it was valid."""
    return history.account_history(*_inputs(spark, data_dir))


def last_log_id(spark: SparkSession, log_path: str, run_id: str, id_col: str = "id") -> int:
    """The id after which ``run_id`` numbers its rows in the audit log: a rerun keeps the ids it had."""
    log = storage.read_existing(spark, log_path)
    if log is None:
        return 0
    first, last = log.agg(F.min(F.when(F.col("run_id") == run_id, F.col(id_col))), F.max(id_col)).first()
    return int(last or 0) if first is None else int(first) - 1


def update_and_log(
    spark: SparkSession,
    accounts: DataFrame,
    snapshot_path: str,
    log_path: str,
    set_column: str,
    set_value,
    where_column: str,
    where_value,
    changed_at: str | dt.datetime,
    changed_by: str | None = None,
) -> DataFrame:
    """Write the updated table as a new snapshot and log one audit row per value actually changed.

    Audit ids continue after the log's highest id. The log is partitioned by ``run_id``, a digest
    of the snapshot path and the update, so a rerun with the same arguments replaces its own rows.
    """
    update = (snapshot_path, set_column, set_value, where_column, where_value, str(changed_at), changed_by)
    run_id = f"run-{sha256(repr(update).encode()).hexdigest()[:16]}"
    storage.write_snapshot(audit.update_where(accounts, set_column, set_value, where_column, where_value), snapshot_path)
    rows = audit.update_audit_rows(accounts, set_column, set_value, where_column, where_value, changed_at, changed_by)
    numbered = with_dense_ids(rows, last_log_id(spark, log_path, run_id), "id").select(*audit.LOG_COLUMNS)
    storage.overwrite_partitions(numbered.withColumn("run_id", F.lit(run_id)), log_path, ["run_id"])
    return spark.read.parquet(snapshot_path).select(*audit.ACCOUNT_COLUMNS)


def undo_and_log(
    spark: SparkSession, accounts: DataFrame, snapshot_path: str, log_path: str, actor: str, changed_at: str | dt.datetime, changed_by: str | None = None
) -> DataFrame:
    """Take back what ``actor`` changed last, as a new snapshot, and log one row per value that goes back.

    The log (AUDIT_COLUMNS, partitioned by ``run_id``) gets edit ids after its highest. A rerun with
    the same snapshot path and actor ignores and replaces its own rows.
    """
    run_id = f"undo-{sha256(repr((snapshot_path, actor)).encode()).hexdigest()[:16]}"
    earlier = spark.read.parquet(log_path).where(F.col("run_id") != run_id)
    restored = history.undo_changes(accounts, history.latest_series(earlier, actor))
    storage.write_snapshot(restored, snapshot_path)
    after = spark.read.schema(SCHEMAS["app_users"]).parquet(snapshot_path)
    rows = audit.snapshot_diff(accounts, after).withColumns(
        {"changed_at": ts_literal(changed_at), "changed_by": F.current_user() if changed_by is None else F.lit(changed_by)}
    )
    numbered = with_dense_ids(rows, last_log_id(spark, log_path, run_id, "edit_id"), "edit_id").select(*audit.AUDIT_COLUMNS)
    storage.overwrite_partitions(numbered.withColumn("run_id", F.lit(run_id)), log_path, ["run_id"])
    return after


def undo_account_changes_job(spark: SparkSession, data_dir: str, actor: str = "etl_loader") -> DataFrame:
    """The account table after its change feed, without what ``actor`` changed last in each field."""
    run, (users, edits) = new_run_dir(spark, "account_undo"), _inputs(spark, data_dir)
    accounts = spark.read.schema(SCHEMAS["app_users"]).parquet(storage.write_snapshot(audit.current_users(users, edits), f"{run}/accounts"))
    logged = audit.audit_changes(users, edits).withColumn("run_id", F.lit("feed"))
    storage.overwrite_partitions(logged, f"{run}/audit_log", ["run_id"])
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return undo_and_log(spark, accounts, f"{run}/restored", f"{run}/audit_log", actor, now)


def update_where_job(
    spark: SparkSession,
    data_dir: str,
    set_column: str = "name",
    set_value: str = "INSERT_name",
    where_column: str = "role",
    where_value: str = "DA",
) -> DataFrame:
    """Set a column on matching account rows, as a new snapshot, logging every change."""
    run = new_run_dir(spark, "account_update")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return update_and_log(
        spark, read_table(spark, data_dir, "app_users"), f"{run}/accounts", f"{run}/audit_log",
        set_column, set_value, where_column, where_value, now,
    )


def export_path(out_root: str, run_date: dt.date, window: str = "two_days") -> str:
    """Folder of the audit export of ``run_date``; exports of other windows than two days name theirs."""
    suffix = "" if window == "two_days" else f"_{window}"
    return f"{out_root}/users_audit_export_{run_date.isoformat()}{suffix}"


def export_audit(audit_log: DataFrame, out_root: str, run_date: dt.date = DEFAULT_RUN_DATE, window: str = "two_days") -> str:
    """Write the audit rows of the run's window as CSV with a header under a dated name.

    The export is a folder of part files (one per task); a rerun for the same date and window replaces it.
    """
    start, end, inclusive = audit.export_window(run_date, window)
    rows = audit.changed_between(audit_log, start, end, inclusive)
    path = export_path(out_root, run_date, window)
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


# Reading keeps the two apart: the parser maps an unquoted empty field to the null marker and a
# quoted empty field to the empty string, and only the marker becomes null.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with the same values it was written with (null stays null, "" stays "")."""
    return spark.read.schema(SCHEMAS["users_audit"]).options(**CSV_READ_OPTIONS).csv(path)


def audit_export_job(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Export the two-day window before ``run_date`` and return the file's rows as read back."""
    path = export_audit(read_table(spark, data_dir, "users_audit"), new_run_dir(spark, "audit_export"), run_date, "two_days")
    return read_export(spark, path)


def audit_export_yesterday_job(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Export only the day before ``run_date`` and return the file's rows as read back."""
    path = export_audit(read_table(spark, data_dir, "users_audit"), new_run_dir(spark, "audit_export"), run_date, "yesterday")
    return read_export(spark, path)


def recent_audit_rows_report(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` newest rows of the audit log with their rank."""
    return audit.recent_rows(read_table(spark, data_dir, "users_audit"), k)
