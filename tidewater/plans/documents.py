"""Jobs on the event document collection: inactivity, archival, reports and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.operators import archive
from tidewater.operators.edits import without_held_keys
from tidewater.operators.expiry import parse_time
from tidewater.plans import storage
from tidewater.session import new_run_dir
from tidewater.sources import documents
from tidewater.sources.tables import SCHEMAS, read_table

DEFAULT_AS_OF = "2025-07-01 00:00:00"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("archived_users_count", T.LongType()),
        T.StructField("archived_user_ids", T.ArrayType(T.LongType())),
    ]
)


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_docs")


def inactive_users_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Users registered over 30 days before ``as_of`` whose latest event is over 14 days old."""
    return archive.inactive_users(_docs(spark, data_dir), as_of)


def stale_event_users(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """user_id of every document that is old by both registration and its own event time."""
    return archive.stale_events(_docs(spark, data_dir), as_of)


def last_seen_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest event time and earliest registration date of every user."""
    return archive.user_last_seen(_docs(spark, data_dir))


def count_documents_report(spark: SparkSession, data_dir: str, event_type: str = "purchase") -> DataFrame:
    """All documents and those of one event type, counted."""
    return archive.count_documents(_docs(spark, data_dir), event_type)


def first_documents_report(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` documents with the smallest _id."""
    return archive.first_documents(_docs(spark, data_dir), n)


def report_path(report_root: str, as_of: str | dt.datetime) -> str:
    """Folder of the archival report of the run date of ``as_of``."""
    return f"{report_root}/report_from_{parse_time(as_of).date().isoformat()}"


def write_report(report: DataFrame, report_root: str, as_of: str | dt.datetime) -> str:
    """Write the one-row report as UTF-8 JSON named for the run date; a same-day rerun replaces it."""
    path = report_path(report_root, as_of)
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read an archival report back with its declared schema."""
    return spark.read.schema(REPORT_SCHEMA).json(path)


def archive_run(
    spark: SparkSession,
    live: DataFrame,
    work_dir: str,
    archive_path: str,
    report_root: str,
    live_out_path: str,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
) -> dict[str, str]:
    """Move all documents of users inactive at ``as_of`` from ``live`` to the archive.

    Order of writes, so that a stop at any point loses nothing and a rerun repeats safely:

    1. the user set is frozen to ``work_dir/users`` (every later step reads this one set);
    2. their documents are appended to ``archive_path``, skipping _ids already archived;
    3. the run report is written (replacing a same-day report);
    4. the remaining documents are written as a new live snapshot at ``live_out_path``.
    """
    users_path = f"{work_dir}/users"
    storage.write_snapshot(archive.inactive_users(live, as_of).select("user_id"), users_path)
    users = spark.read.parquet(users_path)

    moving = archive.documents_of(live, users)
    archived = storage.read_existing(spark, archive_path)
    if archived is not None:
        moving = without_held_keys(moving, archived, "_id").select(*live.columns)
    storage.append_rows(moving, archive_path)

    report = write_report(archive.archive_report(users, as_of), report_root, as_of)
    storage.write_snapshot(archive.documents_not_of(live, users), live_out_path)
    return {"users": users_path, "archive": archive_path, "report": report, "live": live_out_path}


def _run_archival(spark: SparkSession, data_dir: str, as_of: str) -> dict[str, str]:
    run = new_run_dir(spark, "archive_users")
    return archive_run(
        spark, _docs(spark, data_dir), f"{run}/work", f"{run}/archived_users", f"{run}/reports", f"{run}/live", as_of
    )


def archive_report_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the archival report for ``as_of`` and return it as read back from its JSON file."""
    run = new_run_dir(spark, "archive_report")
    users = archive.inactive_users(_docs(spark, data_dir), as_of)
    path = write_report(archive.archive_report(users, as_of), f"{run}/reports", as_of)
    return read_report(spark, path)


def archive_users_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the archival and return the live documents left."""
    paths = _run_archival(spark, data_dir, as_of)
    return spark.read.schema(SCHEMAS["event_docs"]).parquet(paths["live"])


def archived_documents_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the archival and return the documents it moved to the archive collection."""
    paths = _run_archival(spark, data_dir, as_of)
    return spark.read.schema(SCHEMAS["event_docs"]).parquet(paths["archive"])


def load_event_docs(spark: SparkSession, json_path: str, collection_path: str, layout: str = documents.LINES) -> DataFrame:
    """Append JSON event documents to the collection table and return the collection."""
    docs = documents.read_documents(spark, json_path, SCHEMAS["event_docs"], layout)
    storage.append_rows(docs, collection_path)
    return spark.read.schema(SCHEMAS["event_docs"]).parquet(collection_path)

