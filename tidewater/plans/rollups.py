"""Rollup jobs: raw daily rollup, stored partial state and its merge, compaction, reconciliation, expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import expiry, rollup
from tidewater.plans import storage
from tidewater.session import new_run_dir
from tidewater.sources.tables import read_table

DEFAULT_AS_OF = "2025-07-01 00:00:00"
ROLLUP_EXPIRY_AS_OF = "2025-10-15 00:00:00"


def by_ingest_day(events: DataFrame) -> DataFrame:
    """Tag each row with ``batch_id``: the UTC date of ``ingested_at`` as days since 1970-01-01."""
    return events.withColumn("batch_id", F.unix_date(F.to_date("ingested_at")).cast("long"))


def daily_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rollup of ``user_events`` per event day and type."""
    return rollup.daily_rollup(read_table(spark, data_dir, "user_events"))


def approx_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per event day and type from fixed-size sketches."""
    return rollup.approx_daily_users(read_table(spark, data_dir, "user_events"))


def rollup_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact partial state of ``user_events``, one batch per UTC ingest day."""
    return rollup.rollup_state_users(by_ingest_day(read_table(spark, data_dir, "user_events")))


STATE_BUILDERS = {
    "users": rollup.rollup_state_users,
    "sketch": rollup.rollup_state_sketch,
}
STATE_MERGERS = {
    "users": rollup.merge_state_users,
    "sketch": rollup.merge_state_sketch,
}


def write_partial_state(events: DataFrame, path: str, mode: str = "users") -> str:
    """Write per-batch partial state, one partition per batch; a rerun of a batch replaces it.

    The state is range-partitioned on (batch_id, event_date) first, so each task writes a
    contiguous run of batches (a few files per batch folder rather than one per task), and a
    large batch is still split over several tasks.
    """
    state = STATE_BUILDERS[mode](events)
    return storage.overwrite_partitions(state.repartitionByRange("batch_id", "event_date"), path, ["batch_id"])


def _stored_state(spark: SparkSession, data_dir: str, name: str, mode: str) -> DataFrame:
    """Write the partial state of ``user_events`` per ingest day and return it as read back."""
    events = by_ingest_day(read_table(spark, data_dir, "user_events"))
    path = write_partial_state(events, new_run_dir(spark, name), mode=mode)
    return storage.read_snapshot(spark, path, STATE_BUILDERS[mode](events).schema)


def rollup_merge_report(spark: SparkSession, data_dir: str, mode: str = "users") -> DataFrame:
    """Store partials per ingest day, then merge them without the raw rows."""
    return STATE_MERGERS[mode](_stored_state(spark, data_dir, "rollup_state", mode))


def rollup_merge_sketch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``rollup_merge_report`` with fixed-size distinct-user sketches."""
    return rollup.merge_state_sketch(_stored_state(spark, data_dir, "rollup_sketch_state", "sketch"))


def compact(spark: SparkSession, partial_path: str, compacted_path: str, previous_compacted: str | None = None) -> tuple[str, int | None]:
    """Fold the partials (and an earlier compacted snapshot) into a new snapshot at ``compacted_path``.

    The snapshot has two levels: ``totals``, one finished row per event day and type with the highest
    batch folded in, and ``users``, the per-user state that later partials are merged with. Returns
    the path and that batch.
    """
    partials = storage.read_or_empty(spark, partial_path, rollup.USER_STATE_SCHEMA)
    base = None if previous_compacted is None else read_compacted(spark, previous_compacted)
    live = rollup.live_state(base, partials, None if base is None else rollup.highest_batch(base))
    high = rollup.highest_batch(live)
    storage.write_snapshot(rollup.compact_state_users(live, high), f"{compacted_path}/users")
    totals = rollup.merge_state_users(read_compacted(spark, compacted_path)).withColumn("batch_id", F.lit(high).cast("long"))
    storage.write_snapshot(totals, f"{compacted_path}/totals")
    return compacted_path, high


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """The per-user state of a compacted snapshot, to be merged with later partials."""
    return storage.read_or_empty(spark, f"{path}/users", rollup.USER_STATE_SCHEMA)


def read_compacted_totals(spark: SparkSession, path: str) -> DataFrame:
    """The daily rollup that a compacted snapshot holds, without reading its users."""
    schema = "event_date date, event_type string, unique_users long, total_points long, total_actions long, batch_id long"
    return storage.read_or_empty(spark, f"{path}/totals", schema).select(*rollup.ROLLUP_COLUMNS)


def rollup_compact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-user partials, compact them, and return the totals of the compacted snapshot."""
    run = new_run_dir(spark, "rollup_compact")
    write_partial_state(by_ingest_day(read_table(spark, data_dir, "user_events")), f"{run}/partials")
    path, _ = compact(spark, f"{run}/partials", f"{run}/compacted")
    return read_compacted_totals(spark, path)


def login_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct usernames and actions per day and event type of the login outbox."""
    return rollup.login_rollup(read_table(spark, data_dir, "user_logins"))


def rollup_reconcile_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, stored: DataFrame | None = None) -> DataFrame:
    """Stored aggregates (which outlive raw rows) against a rollup of the raw rows that survive expiry.

    ``stored`` is the stored daily rollup (for example ``rollup.merge_state_users`` of a state
    table); by default it is the rollup of every row of ``user_events``, which is what the stored
    aggregates hold when nothing has expired from them.
    """
    events = read_table(spark, data_dir, "user_events")
    stored = rollup.daily_rollup(events) if stored is None else stored
    raw = rollup.daily_rollup(expiry.expire_rows(events, "event_time", as_of, expiry.RAW_EVENT_DAYS, keep_null=False))
    return rollup.reconcile(stored, raw, expiry.first_complete_date(as_of, expiry.RAW_EVENT_DAYS))


def expire_state(spark: SparkSession, state_path: str, out_path: str, as_of: str = ROLLUP_EXPIRY_AS_OF) -> str:
    """Write the partial state of days still within 180 days of ``as_of`` as a new snapshot by event_date.

    Expired days are dropped whole; the kept state is unchanged and still mergeable.
    """
    kept = expiry.expire_dates(storage.read_or_empty(spark, state_path, rollup.USER_STATE_SCHEMA), "event_date", as_of, expiry.ROLLUP_DAYS)
    return storage.write_snapshot(kept.repartitionByRange("event_date"), out_path, partition_by=["event_date"])


def expire_rollup_report(spark: SparkSession, data_dir: str, as_of: str = ROLLUP_EXPIRY_AS_OF) -> DataFrame:
    """Daily aggregates kept after 180-day expiry.

    The exact aggregate state of ``user_events`` is expired by day and the kept state is written
    as a new date-partitioned snapshot (one write), then merged into the daily rows.
    """
    state = rollup.rollup_state_users(read_table(spark, data_dir, "user_events"))
    kept = expiry.expire_dates(state, "event_date", as_of, expiry.ROLLUP_DAYS)
    path = storage.write_snapshot(kept.repartitionByRange("event_date"), new_run_dir(spark, "rollup_expired"), partition_by=["event_date"])
    return rollup.merge_state_users(storage.read_snapshot(spark, path, kept.schema))


def daily_active_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per day over all event types, merged from stored exact partials only."""
    return rollup.daily_active_users(_stored_state(spark, data_dir, "dau_state", "users"))
