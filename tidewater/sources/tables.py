"""Explicit schemas of the activity tables and a reader that applies them.

Reading with a declared schema keeps jobs independent of file-level inference, lets Parquet
prune columns to what a query selects, and fails fast when a file drifts from the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_INFO = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("registration_date", T.TimestampType()),
    ]
)

RATING = T.StructType(
    [
        T.StructField("sommelier", T.DoubleType()),
        T.StructField("users", T.ArrayType(T.LongType())),
    ]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Raw activity feed of the event store.
    "user_events": _schema(
        ("user_id", T.LongType()),
        ("event_type", T.StringType()),
        ("points_spent", T.LongType()),
        ("event_time", T.TimestampType()),
        ("ingested_at", T.TimestampType()),
    ),
    # One document per event, with a profile copied into each.
    "event_docs": _schema(
        ("_id", T.StringType()),
        ("user_id", T.LongType()),
        ("event_type", T.StringType()),
        ("event_time", T.TimestampType()),
        ("user_info", USER_INFO),
    ),
    # Drinks catalog of mixed-shape documents.
    "products": _schema(
        ("_id", T.StringType()),
        ("name", T.StringType()),
        ("type", T.StringType()),
        ("price", T.DoubleType()),
        ("country", T.StringType()),
        ("available", T.BooleanType()),
        ("vintage", T.LongType()),
        ("region", T.StringType()),
        ("grape", T.ArrayType(T.StringType())),
        ("rating", RATING),
        ("volume", T.DoubleType()),
        ("abv", T.DoubleType()),
        ("tags", T.ArrayType(T.StringType())),
        ("age", T.LongType()),
    ),
    # Login outbox as dumped for loading.
    "user_logins": _schema(
        ("id", T.LongType()),
        ("character_name", T.StringType()),
        ("username", T.StringType()),
        ("event_type", T.StringType()),
        ("event_time", T.TimestampType()),
        ("sent_to_kafka", T.BooleanType()),
    ),
    # Raw records of the login topics.
    "topic_messages": _schema(
        ("topic", T.StringType()),
        ("msg_partition", T.IntegerType()),
        ("msg_offset", T.LongType()),
        ("msg_timestamp", T.TimestampType()),
        ("value", T.StringType()),
    ),
    # Account table before the change feed.
    "app_users": _schema(
        ("id", T.LongType()),
        ("name", T.StringType()),
        ("email", T.StringType()),
        ("role", T.StringType()),
        ("updated_at", T.TimestampType()),
    ),
    # Change feed of the account table: the row image after each edit.
    "app_user_edits": _schema(
        ("edit_id", T.LongType()),
        ("id", T.LongType()),
        ("op", T.StringType()),
        ("name", T.StringType()),
        ("email", T.StringType()),
        ("role", T.StringType()),
        ("updated_at", T.TimestampType()),
        ("changed_at", T.TimestampType()),
        ("changed_by", T.StringType()),
    ),
    # Field-level audit log.
    "users_audit": _schema(
        ("id", T.LongType()),
        ("user_id", T.LongType()),
        ("changed_at", T.TimestampType()),
        ("changed_by", T.StringType()),
        ("field_changed", T.StringType()),
        ("old_value", T.StringType()),
        ("new_value", T.StringType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Path of one table's Parquet file in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def utc_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: every date these jobs derive is a UTC calendar date."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema (in a UTC session)."""
    return utc_session(spark).read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Read one table as a file stream.

    File streams need a directory, so the table's folder is watched with a glob that matches the
    table's own file(s).
    """
    reader = utc_session(spark).readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}.parquet")
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(data_dir)
