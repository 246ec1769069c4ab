"""Cohort retention and daily rollups on small hand-built event tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import rollup
from tidewater.plans import event_store
from tidewater.session import new_run_dir
from tidewater.sources.tables import SCHEMAS

# Made-up accounts of one week: events at both ends of a day, a repeated row, returns on day 7 and day 8.
BIG_ID = 2**40 + 3
WEEK = [
    (70, "login", 0, "2025-06-02 00:00:00"), (70, "purchase", 40, "2025-06-02 23:59:59"), (70, "login", 0, "2025-06-09 08:15:00"),
    (71, "login", 0, "2025-06-02 12:00:00"), (71, "login", 0, "2025-06-02 12:00:00"), (71, "login", 0, "2025-06-10 00:00:00"),
    (72, "signup", 0, "2025-06-03 17:30:00"),
    (BIG_ID, "purchase", 5, "2025-06-03 09:00:00"), (BIG_ID, "logout", 0, "2025-06-04 00:00:00"),
]


def events_df(spark, rows):
    """rows: (user_id, event_type, points_spent, event_time, ingested_at)."""
    return spark.createDataFrame(rows, SCHEMAS["user_events"])


def week(spark):
    return events_df(spark, [(u, t, p, dt.datetime.fromisoformat(at), dt.datetime.fromisoformat(at)) for u, t, p, at in WEEK])


def june(day):
    return dt.date(2025, 6, day)


def test_rollup_of_a_week(spark):
    out = {(r.event_date, r.event_type): (r.unique_users, r.total_points, r.total_actions) for r in rollup.daily_rollup(week(spark)).collect()}
    assert out == {
        (june(2), "login"): (2, 0, 3),
        (june(2), "purchase"): (1, 40, 1),
        (june(3), "purchase"): (1, 5, 1),
        (june(3), "signup"): (1, 0, 1),
        (june(4), "logout"): (1, 0, 1),
        (june(9), "login"): (1, 0, 1),
        (june(10), "login"): (1, 0, 1),
    }


def test_percent_text_rounds_half_to_even(spark):
    df = spark.createDataFrame(
        [(1, 32), (23, 4000), (1, 3), (1, 8), (0, 7), (7, 7), (2, 3)], "returned long, total long"
    )
    from tidewater.functions.columns import percent_label

    got = [r[0] for r in df.select(percent_label("returned", "total")).collect()]
    assert got == ["3.12%", "0.57%", "33.33%", "12.5%", "0%", "100%", "66.67%"]


def _split_state(events, seed_value, parts):
    rng = random.Random(seed_value)
    salt = rng.randint(0, 10_000)
    tagged = events.withColumn("batch_id", F.pmod(F.xxhash64(F.lit(salt), *events.columns), F.lit(parts)).cast("long"))
    return rollup.rollup_state_users(tagged)


def test_merged_state_equals_rollup_for_any_split(spark, odd_dir):
    from tidewater.sources.tables import read_table

    events = read_table(spark, odd_dir, "user_events")
    want = sorted(tuple(r) for r in rollup.daily_rollup(events).collect())
    for seed_value, parts in [(1, 1), (2, 3), (3, 17)]:
        got = sorted(tuple(r) for r in rollup.merge_state_users(_split_state(events, seed_value, parts)).collect())
        assert got == want
        salt = random.Random(seed_value).randint(0, 10_000)
        tagged = events.withColumn("batch_id", F.pmod(F.xxhash64(F.lit(salt), *events.columns), F.lit(parts)).cast("long"))
        got_rows = sorted(tuple(r) for r in rollup.merge_state_users(rollup.rollup_state_users(tagged)).collect())
        assert got_rows == want


def test_per_user_state_is_exact_for_sparse_ids(spark):
    rng = random.Random(11)
    t0 = dt.datetime(2025, 5, 1, 10)
    ids = [rng.getrandbits(62) for _ in range(300)]
    rows = [(i, "login", 1, t0, t0) for i in ids] + [(ids[0], "login", 2, t0, t0)]
    events = events_df(spark, rows)
    got = [tuple(r) for r in rollup.merge_state_users(rollup.rollup_state_users(events)).collect()]
    assert got == [(t0.date(), "login", 300, 302, 301)]


def test_big_ids_and_case_sensitive_types(spark):
    big = 2**40 + 5
    t0 = dt.datetime(2025, 5, 1, 0, 0, 0)
    rows = [
        (big, "login", 0, t0, t0), (big + 1, "login", 0, t0, t0), (big, "Login", 0, t0, t0),
        (7, "purchase", None, t0, t0), (7, "purchase", 5, t0, t0), (8, "login ", 0, t0, t0),
    ]
    events = events_df(spark, rows)
    merged = {(r.event_type): (r.unique_users, r.total_points, r.total_actions) for r in rollup.merge_state_users(rollup.rollup_state_users(events)).collect()}
    assert merged == {"login": (2, 0, 2), "Login": (1, 0, 1), "purchase": (1, 5, 2), "login ": (1, 0, 1)}


def test_compaction_laws(spark, small_dir):
    from tidewater.plans.rollups import by_ingest_day
    from tidewater.sources.tables import read_table

    events = by_ingest_day(read_table(spark, small_dir, "user_events"))
    partials = rollup.rollup_state_users(events).cache()
    want = sorted(tuple(r) for r in rollup.daily_rollup(events).collect())
    high = rollup.highest_batch(partials)
    compacted = rollup.compact_state_users(partials, high).cache()
    assert compacted.groupBy(*rollup.KEYS, "user_id").count().where("count > 1").count() == 0
    assert sorted(tuple(r) for r in rollup.merge_state_users(compacted).collect()) == want
    again = rollup.compact_state_users(compacted, high)
    assert sorted(tuple(r) for r in rollup.merge_state_users(again).collect()) == want
    replayed = rollup.live_state(compacted, partials, high)
    assert sorted(tuple(r) for r in rollup.merge_state_users(replayed).collect()) == want
    extra_time = dt.datetime(2025, 6, 30, 10)
    extra = events_df(spark, [(424242, "login", 3, extra_time, extra_time)]).withColumn("batch_id", F.lit(high + 1).cast("long"))
    grown = rollup.live_state(compacted, partials.unionByName(rollup.rollup_state_users(extra)), high)
    want_grown = sorted(tuple(r) for r in rollup.daily_rollup(events.unionByName(extra)).collect())
    assert sorted(tuple(r) for r in rollup.merge_state_users(grown).collect()) == want_grown


def test_compacted_totals_have_one_row_per_key(spark, small_dir):
    from tidewater.plans import rollups
    from tidewater.sources.tables import read_table

    events = rollups.by_ingest_day(read_table(spark, small_dir, "user_events"))
    run, middle = new_run_dir(spark, "test_compact"), events.agg(F.expr("percentile(batch_id, 0.5)")).first()[0]
    rollups.write_partial_state(events.where(F.col("batch_id") <= middle), f"{run}/partials")
    first, high = rollups.compact(spark, f"{run}/partials", f"{run}/first")
    rollups.write_partial_state(events, f"{run}/partials")  # earlier batches are replayed
    second, top = rollups.compact(spark, f"{run}/partials", f"{run}/second", first)
    assert high <= middle < top
    want = sorted(map(tuple, rollup.daily_rollup(events).collect()))
    assert sorted(map(tuple, rollups.read_compacted_totals(spark, second).collect())) == want
    rollups.write_partial_state(events.limit(0), f"{run}/none")
    empty, _ = rollups.compact(spark, f"{run}/none", f"{run}/nothing")
    assert rollups.read_compacted_totals(spark, empty).count() == 0


def test_sketch_estimates_within_bound(spark, mid_dir):
    from tidewater.plans.rollups import by_ingest_day
    from tidewater.sources.tables import read_table

    events = read_table(spark, mid_dir, "user_events")
    exact = {(r.event_date, r.event_type): r.unique_users for r in rollup.daily_rollup(events).collect()}
    for state in (rollup.rollup_state_sketch(by_ingest_day(events)), rollup.rollup_state_sketch(events)):
        est = {(r.event_date, r.event_type): r.unique_users for r in rollup.merge_state_sketch(state).collect()}
        assert est.keys() == exact.keys()
        assert all(abs(est[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())
    approx = {(r.event_date, r.event_type): r.approx_unique_users for r in rollup.approx_daily_users(events).collect()}
    assert all(abs(approx[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())


def test_reconcile_with_stored_state_equals_default(spark, odd_dir):
    from tidewater.plans import rollups
    from tidewater.sources.tables import read_table

    events = read_table(spark, odd_dir, "user_events")
    stored = rollup.merge_state_users(rollup.rollup_state_users(rollups.by_ingest_day(events)))
    with_state = sorted(map(tuple, rollups.rollup_reconcile_report(spark, odd_dir, stored=stored).collect()), key=repr)
    default = sorted(map(tuple, rollups.rollup_reconcile_report(spark, odd_dir).collect()), key=repr)
    assert with_state == default
    assert all(r[-1] for r in default)


def test_expiring_stored_state_keeps_whole_recent_days(spark, small_dir):
    from tidewater.operators import expiry
    from tidewater.plans import rollups
    from tidewater.session import new_run_dir
    from tidewater.sources.tables import read_table

    events = read_table(spark, small_dir, "user_events")
    run = new_run_dir(spark, "test_expire_state")
    rollups.write_partial_state(rollups.by_ingest_day(events), f"{run}/state")
    as_of = "2025-10-15 00:00:00"
    rollups.expire_state(spark, f"{run}/state", f"{run}/kept", as_of)
    got = sorted(tuple(r) for r in rollup.merge_state_users(spark.read.parquet(f"{run}/kept")).collect())
    want = sorted(tuple(r) for r in expiry.expire_dates(rollup.daily_rollup(events), "event_date", as_of).collect())
    assert got == want and min(r[0] for r in got) == dt.date(2025, 4, 19)


def test_expired_store_keeps_rows_without_a_time(spark):
    """Made-up events: one without a time, one alive, one expired; then a day by which all have expired."""
    run = new_run_dir(spark, "test_expire_store")
    rows = [(1, "login", 0, None), (2, "login", 0, dt.datetime(2025, 6, 20)), (3, "login", 0, dt.datetime(2025, 3, 2))]
    events = events_df(spark, [(*r, dt.datetime(2025, 6, 21)) for r in rows]).withColumn("event_date", F.to_date("event_time"))
    events.write.partitionBy("event_date").parquet(f"{run}/store")
    left = event_store.read_store(spark, event_store.expire_store(spark, f"{run}/store", f"{run}/july", "2025-07-01"))
    assert sorted(r.user_id for r in left.collect()) == [1, 2]
    timed = events.where("event_time is not null")
    timed.write.partitionBy("event_date").parquet(f"{run}/timed")
    assert event_store.read_store(spark, event_store.expire_store(spark, f"{run}/timed", f"{run}/later", "2026-07-01")).count() == 0


def test_rollup_with_every_day_expired_is_empty(spark, odd_dir):
    from tidewater.plans import rollups

    kept = rollups.expire_rollup_report(spark, odd_dir, "2026-06-01 00:00:00")
    assert kept.columns == rollup.ROLLUP_COLUMNS and kept.count() == 0


def test_batches_offered_again_add_nothing(spark, monkeypatch):
    day = dt.datetime(2025, 4, 2, 8)
    raw = spark.createDataFrame([(i, "login", None, day - dt.timedelta(days=i % 3), day) for i in range(1, 13)], "user_id long, event_type string, points_spent long, event_time timestamp, ingested_at timestamp")
    raw = raw.select(*SCHEMAS["user_events"].fieldNames())
    offers = raw.withColumn("batch_id", F.col("user_id") % 2).crossJoin(spark.range(2).withColumnRenamed("id", "offer"))
    run = new_run_dir(spark, "test_append")
    paths = (f"{run}/store", f"{run}/rejects")
    assert event_store.append_batches(spark, offers.where("batch_id = 0"), *paths) == 1

    def stopped(*args, write=event_store.storage.append_rows):
        if "_appended" in args[1]:
            raise RuntimeError("stopped for the test")
        return write(*args)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(event_store.storage, "append_rows", stopped)
        event_store.append_batches(spark, offers, *paths)
    assert event_store.read_store(spark, paths[0]).count() == 6
    assert event_store.append_batches(spark, offers, *paths) == 1
    assert event_store.append_batches(spark, offers, *paths) == 0
    stored = event_store.read_store(spark, paths[0])
    assert sorted(r.user_id for r in stored.collect()) == list(range(1, 13))
    assert sorted((r.batch_id, r.rows) for r in event_store.appended_batches(spark, paths[0]).collect()) == [(0, 6), (1, 6)]
    files = lambda rows: {r.f for r in rows.select(F.input_file_name().alias("f")).collect()}
    one_day = files(stored.where("event_date = DATE'2025-04-01'"))
    assert len(one_day) == 2 and all("event_date=2025-04-01" in f for f in one_day) and len(files(stored)) == 6


def test_batches_are_appended_to_a_loaded_store(spark, odd_dir):
    run, raw = new_run_dir(spark, "test_append_loaded"), spark.read.parquet(f"{odd_dir}/user_events.parquet")
    loaded = event_store.load_events(spark, raw, f"{run}/store", f"{run}/rejects").count()
    more = raw.selectExpr("*", "1L AS batch_id", "0 AS offer")
    assert event_store.append_batches(spark, more, f"{run}/store", f"{run}/more-rejects") == 1
    assert event_store.read_store(spark, f"{run}/store").count() == 2 * loaded


def test_an_append_reads_offered_rows_to_count_them_and_for_each_write(spark):
    day = dt.datetime(2025, 4, 2, 8)
    reads = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def read(_):
        reads.add(1)
        return True

    def offer(batch_id):
        rows = [(user, "login", user % 3 - 1, day, day) for user in range(1, 11)]
        return events_df(spark, rows).where(read.asNondeterministic()("user_id")).withColumns({"batch_id": F.lit(batch_id), "offer": F.lit(0)})

    run = new_run_dir(spark, "test_append_reads")
    paths = (f"{run}/store", f"{run}/rejects")
    for appended in (1, 2):
        assert event_store.append_batches(spark, offer(appended), *paths) == 1
        assert reads.value == appended * 3 * 10


def test_an_appended_busy_day_is_split_and_its_files_are_sorted(spark):
    busy = F.expr("timestamp'2025-04-02 00:00:00' + make_dt_interval(0, 0, 0, id * 37 % 86400)")
    late = F.expr("timestamp'2025-03-01 08:00:00' + make_dt_interval(id % 5)")
    raw = spark.range(0, 40000, 1, 8).select(
        F.col("id").alias("user_id"), F.element_at(F.array(*map(F.lit, ("login", "logout", "purchase"))), (F.col("id") % 3 + 1).cast("int")).alias("event_type"),
        F.lit(None).cast("long").alias("points_spent"), F.when(F.col("id") % 50 == 0, late).otherwise(busy).alias("event_time"),
        F.lit("2025-04-02 23:00:00").cast("timestamp").alias("ingested_at"), F.lit(1).alias("batch_id"), F.lit(0).alias("offer"),
    )
    run, size = new_run_dir(spark, "test_append_busy"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "100k")
    try:
        event_store.append_batches(spark, raw, f"{run}/store", f"{run}/rejects")
    finally:
        spark.conf.unset(size)
    stored = event_store.read_store(spark, f"{run}/store")
    assert stored.select("user_id").distinct().count() == stored.count() == 40000
    files = {}
    for r in stored.select("event_date", "event_type", "event_time", F.input_file_name().alias("f"), F.monotonically_increasing_id().alias("at")).orderBy("at").collect():
        files.setdefault((r.event_date, r.f), []).append((r.event_type, r.event_time))
    assert all(rows == sorted(rows) for rows in files.values())
    busy_day = [len(rows) for (day, _), rows in files.items() if day == dt.date(2025, 4, 2)]
    assert len(busy_day) > 2 and max(busy_day) < 39200 / 2
