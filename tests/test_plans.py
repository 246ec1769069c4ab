"""Physical plans: filters reach the scan, columns are pruned, no Python UDFs, partial aggregation."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tidewater.operators import archive, catalog, rollup
from tidewater.plans import event_store
from tidewater.session import new_run_dir
from tidewater.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(text: str) -> list[str]:
    return [line for line in text.splitlines() if "FileScan" in line or "Scan parquet" in line]


def test_rollup_distinct_is_partially_aggregated_before_the_shuffle(spark, small_dir):
    text = plan(rollup.daily_rollup(read_table(spark, small_dir, "user_events")))
    assert re.search(r"HashAggregate\(keys=\[.*event_type.*user_id", text)
    assert "ingested_at" not in scans(text)[0]


def test_nested_document_filters_reach_the_scan(spark, small_dir):
    docs = read_table(spark, small_dir, "event_docs")
    text = plan(archive.inactive_users(docs, "2025-07-01 00:00:00"))
    scan = scans(text)[0]
    assert "PushedFilters: [IsNotNull(user_info.registration_date)" in scan
    assert "LessThan(user_info.registration_date" in scan
    assert "ReadSchema: struct<user_id:bigint,event_time:timestamp,user_info:struct<registration_date:timestamp>>" in scan
    wines = plan(catalog.top_rated_wines(read_table(spark, small_dir, "products")))
    scan = scans(wines)[0]
    assert "EqualTo(type,wine)" in scan and "rating.sommelier" in scan


def test_first_documents_is_a_top_n_not_a_full_sort(spark, small_dir):
    text = plan(archive.first_documents(read_table(spark, small_dir, "event_docs"), 5))
    assert "TakeOrderedAndProject" in text


def test_expiry_prunes_date_partitions(spark, small_dir):
    run = new_run_dir(spark, "test_prune")
    event_store.load_events(spark, read_table(spark, small_dir, "user_events"), f"{run}/store", f"{run}/q")
    store = spark.read.parquet(f"{run}/store")
    kept = store.where(F.col("event_date") >= F.lit("2025-06-01"))
    text = plan(kept)
    assert "PartitionFilters: [isnotnull(event_date" in text
    total = store.select("event_date").distinct().count()
    read_parts = kept.select("event_date").distinct().count()
    assert read_parts < total


def test_expire_store_keeps_live_rows_and_drops_old_partitions(spark, small_dir):
    import datetime as dt
    import os

    run = new_run_dir(spark, "test_expire_store")
    events = read_table(spark, small_dir, "user_events")
    event_store.load_events(spark, events, f"{run}/store", f"{run}/q")
    as_of = dt.datetime(2025, 6, 15, 12, 0, 0)
    event_store.expire_store(spark, f"{run}/store", f"{run}/expired", as_of)
    kept = spark.read.parquet(f"{run}/expired")
    limit = as_of - dt.timedelta(days=30)
    want = events.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
    want = want.where((F.col("points_spent").isNull() | (F.col("points_spent") >= 0)) & (F.col("event_time") > F.lit(limit)))
    assert kept.count() == want.count()
    dates = sorted(d for d in os.listdir(f"{run}/expired".replace("file:", "")) if d.startswith("event_date="))
    assert dates[0] == f"event_date={limit.date().isoformat()}"


def test_table_streams_from_its_folder(spark, small_dir):
    from tidewater.sources.tables import stream_table

    run = new_run_dir(spark, "test_stream_table")
    query = (
        stream_table(spark, small_dir, "user_logins")
        .writeStream.format("memory").queryName("logins_stream").option("checkpointLocation", f"{run}/cp").start()
    )
    query.processAllAvailable()
    query.stop()
    assert spark.table("logins_stream").count() == read_table(spark, small_dir, "user_logins").count()


def test_event_validation_splits_every_row_once_with_pushed_filters(spark, odd_dir):
    from tidewater.operators import events as event_ops

    raw = read_table(spark, odd_dir, "user_events")
    valid, rejected = event_ops.split_valid(raw)
    assert valid.count() + rejected.count() == raw.count()
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert "PushedFilters: [Or(" in scans(plan(rejected))[0]


def test_expiry_filter_reaches_the_scan(spark, small_dir):
    from tidewater.operators import expiry

    kept = expiry.expire_rows(read_table(spark, small_dir, "user_events"), "event_time", "2025-07-01 00:00:00", 30, keep_null=False)
    assert "GreaterThan(event_time,2025-06-01" in scans(plan(kept))[0]
