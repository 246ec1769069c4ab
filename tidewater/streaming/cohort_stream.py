"""Per-user cohort flags kept current from a stream of events, for any batch split and order.

State per user: the two earliest distinct UTC activity dates seen so far. The flag is 1 when the
second exists and is at most 7 days after the first. A late event can move a user to an earlier
cohort and switch the flag either way, which this state captures exactly: the two smallest of
(old first, old second, batch first, batch second) are the two smallest overall.

Each micro-batch:

1. reduces its events to each touched user's two earliest dates (distinct user-days first, so a
   very active account is a few rows per day, not one per event);
2. looks up the touched users' latest stored version (semi join on the flags table, then
   ``max_by`` on the version - folded map-side);
3. appends one new version per touched user, ``_version`` = the batch id, as partition
   ``batch_id=<n>`` of the flags table (a replay overwrites its own partition and looks up only
   earlier batches, so it writes the same rows again).

Readers take the highest version per user (``operators.retention.latest_version``).

As versions accumulate, ``compact_flags`` folds them into one row per user and records the
highest batch folded in; a stream given that snapshot looks up the snapshot plus only the
newer batch partitions, so each batch reads state in proportion to users, not to history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import days_between
from tidewater.operators.retention import FLAG_COLUMNS, RETURN_HORIZON_DAYS, active_days, latest_version
from tidewater.plans import storage
from tidewater.streaming.common import earlier_batches, run_available, write_batch

STATE_COLUMNS = FLAG_COLUMNS + ["second_date"]


def earliest_two(events: DataFrame, user_col: str = "user_id", time_col: str = "event_time") -> DataFrame:
    """Per user: (user_id, first_date, second_date) - the two earliest distinct activity dates."""
    days = active_days(events, user_col, time_col)
    with_first = days.withColumn("first_date", F.min("activity_date").over(Window.partitionBy("user_id")))
    return with_first.groupBy("user_id", "first_date").agg(
        F.min(F.when(F.col("activity_date") > F.col("first_date"), F.col("activity_date"))).alias("second_date")
    )


def merge_earliest(dates: list[Column]) -> tuple[Column, Column]:
    """(smallest, second smallest distinct) of possibly-null dates."""
    first = F.least(*dates)
    second = F.least(*[F.when(d > first, d) for d in dates])
    return first, second


def flag(first: Column, second: Column, horizon: int = RETURN_HORIZON_DAYS) -> Column:
    """1 when the second distinct date exists and is at most ``horizon`` days after the first."""
    return F.when(second.isNotNull() & (days_between(first, second) <= horizon), 1).otherwise(0).cast("int")


def next_versions(batch_dates: DataFrame, previous: DataFrame | None, version: int) -> DataFrame:
    """New flag rows for the users of ``batch_dates``, merged with their previous state."""
    if previous is None:
        merged = batch_dates.select("user_id", F.col("first_date").alias("f"), F.col("second_date").alias("s"))
    else:
        prev = previous.select("user_id", F.col("cohort_date").alias("pf"), F.col("second_date").alias("ps"))
        joined = batch_dates.join(prev, "user_id", "left")
        f, s = merge_earliest([F.col("pf"), F.col("ps"), F.col("first_date"), F.col("second_date")])
        merged = joined.select("user_id", f.alias("f"), s.alias("s"))
    return merged.select(
        F.col("f").alias("cohort_date"),
        "user_id",
        flag(F.col("f"), F.col("s")).alias("has_returned"),
        F.lit(int(version)).cast("long").alias("_version"),
        F.col("s").alias("second_date"),
    )


def stored_state(spark: SparkSession, flags_path: str, batch_id: int | None, compacted_path: str | None = None) -> DataFrame | None:
    """Every stored state row written before ``batch_id`` (None: by any batch): a compacted snapshot plus newer versions."""
    parts = []
    folded = None
    snapshot = storage.read_existing(spark, compacted_path) if compacted_path else None
    if snapshot is not None:
        folded = snapshot.agg(F.max("folded_upto")).first()[0]
        parts.append(snapshot.select(*STATE_COLUMNS))
    stored = storage.read_existing(spark, flags_path)
    if stored is not None:
        versions = stored if batch_id is None else earlier_batches(stored, batch_id)
        if folded is not None:
            versions = versions.where(F.col("batch_id") > F.lit(int(folded)))
        parts.append(versions.select(*STATE_COLUMNS))
    if not parts:
        return None
    state = parts[0]
    for extra in parts[1:]:
        state = state.unionByName(extra)
    return state


def run_cohort_stream(spark: SparkSession, events: DataFrame, flags_path: str, checkpoint: str, compacted_path: str | None = None) -> None:
    """Consume the available events, appending a new flag version per touched user per batch."""

    def batch(df: DataFrame, batch_id: int) -> None:
        dates = earliest_two(df)
        previous = None
        stored = stored_state(spark, flags_path, batch_id, compacted_path)
        if stored is not None:
            touched = stored.join(dates.select("user_id"), "user_id", "left_semi")
            previous = latest_version(touched, ["user_id"], "_version")
        write_batch(next_versions(dates, previous, batch_id), flags_path, batch_id)

    run_available(events, batch, checkpoint, "cohort_stream", persist=False)


def compact_flags(spark: SparkSession, flags_path: str, out_path: str, previous_compacted: str | None = None) -> int:
    """Write the latest version of every user (from an earlier snapshot plus newer versions) to ``out_path``.

    Returns the highest batch folded in, which the snapshot also records as ``folded_upto``.
    """
    high = spark.read.parquet(flags_path).agg(F.max("batch_id")).first()[0]
    state = stored_state(spark, flags_path, int(high) + 1, previous_compacted)
    latest = latest_version(state, ["user_id"], "_version")
    storage.write_snapshot(latest.withColumn("folded_upto", F.lit(int(high)).cast("long")), out_path)
    return int(high)


def read_flag_versions(spark: SparkSession, flags_path: str) -> DataFrame:
    """Every stored version: cohort_date, user_id, has_returned, _version."""
    return spark.read.parquet(flags_path).select(*FLAG_COLUMNS)


def read_current_flags(spark: SparkSession, flags_path: str, compacted_path: str | None = None) -> DataFrame:
    """The latest version of every user (from a compacted snapshot plus newer versions, if given)."""
    state = stored_state(spark, flags_path, None, compacted_path)
    if state is None:
        raise ValueError(f"no cohort flags are stored at {flags_path}")
    return latest_version(state.select(*FLAG_COLUMNS), ["user_id"], "_version")
