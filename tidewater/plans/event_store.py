"""The event store: a date-partitioned Parquet table of validated raw activity.

A store lies in ``event_date=YYYY-MM-DD`` folders, rows sorted by event_type and event_time inside
each file, so date filters prune partitions and type/time filters skip row groups by their min/max
statistics. Within a date, every load or append has a folder of its own. The list of finished appends,
``_appended`` in the store's folder, tells which of them count: what a stopped append left is never read.

Loads and snapshots are range-partitioned on (event_date, event_type, event_time) before the write:
each task then holds a contiguous slice, writes one or two date folders instead of one file per date,
and a busy day is split over several tasks by the range sampler rather than landing in one. Appends skip
the sampler, which reads all rows once more: they are dealt out by date, and adaptive execution splits
a busy day by its measured size.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tidewater.operators import events as event_ops
from tidewater.operators import expiry
from tidewater.plans import storage
from tidewater.session import new_run_dir
from tidewater.sources.tables import SCHEMAS, read_table

DEFAULT_AS_OF = "2025-07-01 00:00:00"
STORE_SORT = ["event_date", "event_type", "event_time"]
PARTITIONS = ["event_date", "append_id"]
LOADED = "load"  # stands for the append of a store that was written as a whole
APPENDED_SCHEMA = "batch_id long, rows long, append_id string, appended_at timestamp"


def _clustered(df: DataFrame) -> DataFrame:
    return df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in STORE_SORT])


def load_events(spark: SparkSession, raw: DataFrame, store_path: str, quarantine_path: str) -> DataFrame:
    """Replace the store with the valid rows of ``raw``; rejected rows go to the quarantine with a reason.

    A rerun of the same load rewrites both tables, so it never doubles rows.
    """
    valid, rejected = event_ops.split_valid(raw)
    storage.write_snapshot(rejected, quarantine_path)
    storage.write_snapshot(_clustered(valid).withColumn("append_id", F.lit(LOADED)), store_path, PARTITIONS, STORE_SORT)
    return read_store(spark, store_path)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored rows of an event store, with event_date.

    The driver reads the ids of finished appends, one for each call of ``append_batches``. A table
    that only has date folders can be read too.
    """
    schema = StructType([*SCHEMAS["user_events"].fields, StructField("event_date", DateType()), StructField("append_id", StringType())])
    finished = [x.append_id for x in appended_batches(spark, store_path).select("append_id").distinct().collect()]
    rows = storage.read_or_empty(spark, store_path, schema)
    return rows.where(F.col("append_id").isNull() | F.col("append_id").isin(LOADED, *finished)).select(*event_ops.STORE_COLUMNS)


def appended_batches(spark: SparkSession, store_path: str) -> DataFrame:
    """The batches that finished appends have added to a store: APPENDED_SCHEMA."""
    return storage.read_or_empty(spark, f"{store_path}/_appended", APPENDED_SCHEMA)


def load_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``user_events`` with its explicit schema into a fresh store; returns the stored rows."""
    run = new_run_dir(spark, "event_store")
    raw = read_table(spark, data_dir, "user_events")
    return load_events(spark, raw, f"{run}/store", f"{run}/quarantine")


def first_offers(offered: DataFrame) -> DataFrame:
    """``batch_id``, its first ``offer`` and that offer's number of ``rows``, for each offered batch."""
    offers = offered.groupBy("batch_id", "offer").agg(F.count(F.lit(1)).alias("rows"))
    return offers.groupBy("batch_id").agg(F.min(F.struct("offer", "rows")).alias("first")).select("batch_id", "first.*")


def new_batches(offers: DataFrame, appended: DataFrame) -> DataFrame:
    """The rows of ``offers``, one for each offered batch, whose batch is not yet ``appended``."""
    return offers.join(appended, "batch_id", "left_anti")


def append_batches(spark: SparkSession, offered: DataFrame, store_path: str, quarantine_path: str) -> int:
    """Append offered batches of raw rows to the store, each batch at most once.

    ``offered`` holds raw rows with ``batch_id`` and ``offer`` (the attempt number; the same
    batch may be offered more than once). Batches that the store has are skipped; of a batch
    offered several times in one call only its first offer is used. Rows are written before the
    batches are listed as appended, so after a stop between the two a retry writes them again, and only
    the retry's files count. An append adds a file or two to each date that it has rows for, and more
    where a busy day is split.

    The batches to add are chosen in a table with one row per batch. It is held and counted first,
    so Spark knows its size and joins the raw rows to it in place as long as it is small. What is held
    does not read the store: a write to the store would drop it, and the raw rows would be counted again.

    Returns the number of batches added by this call.
    """
    offers = first_offers(offered).persist()
    try:
        chosen = new_batches(offers, appended_batches(spark, store_path))
        added = chosen.count()
        if added:
            valid, rejected = event_ops.split_valid(offered.join(chosen, ["batch_id", "offer"], "left_semi").drop("offer"))
            storage.overwrite_partitions(rejected.hint("rebalance", "batch_id"), quarantine_path, ["batch_id"])
            append_id = F.lit(uuid4().hex).alias("append_id")
            rows = valid.select(*event_ops.STORE_COLUMNS, append_id).hint("rebalance", "event_date")
            storage.append_rows(rows.sortWithinPartitions(*STORE_SORT), store_path, PARTITIONS)
            done = chosen.select("batch_id", "rows", append_id, F.current_timestamp().alias("appended_at"))
            storage.append_rows(done, f"{store_path}/_appended")
    finally:
        offers.unpersist()
    return added


def expire_store(spark: SparkSession, store_path: str, out_path: str, as_of: str | dt.datetime, days: int = expiry.RAW_EVENT_DAYS) -> str:
    """Write the rows alive at ``as_of`` as a new snapshot.

    Date partitions older than the cutoff day are skipped at planning time (partition pruning);
    only the boundary day is filtered row by row. Rows without a time cannot expire and are kept.
    """
    cutoff = expiry.partition_cutoff(as_of, days)
    store = read_store(spark, store_path)
    live = store.where(F.col("event_date").isNull() | (F.col("event_date") >= F.lit(cutoff)))
    kept = expiry.expire_rows(live, "event_time", as_of, days)
    storage.write_snapshot(_clustered(kept).withColumn("append_id", F.lit(LOADED)), out_path, PARTITIONS, STORE_SORT)
    return out_path


def expire_raw_events(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw events alive 30 days after their time at ``as_of``, written as a new snapshot.

    Rows without an event_time cannot expire and are kept (in the null date partition).
    """
    raw = read_table(spark, data_dir, "user_events").withColumn("event_date", F.to_date("event_time"))
    kept = expiry.expire_rows(raw, "event_time", as_of, expiry.RAW_EVENT_DAYS)
    path = storage.write_snapshot(_clustered(kept), new_run_dir(spark, "events_expired"), partition_by=["event_date"], sort_within=STORE_SORT)
    return spark.read.schema(SCHEMAS["user_events"]).parquet(path).select(*event_ops.RAW_COLUMNS)
