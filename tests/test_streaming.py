"""Streaming jobs: equal to their batch versions for any arrival split and order, across restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.operators import audit, rollup
from tidewater.plans import storage
from tidewater.session import new_run_dir
from tidewater.sources.tables import SCHEMAS, read_table
from tidewater.streaming import audit_stream, cohort_stream, rollup_stream


def land_and_run(spark, parts, table, landing, run_stream):
    """Append each part to the watched folder and run the stream after each (same checkpoint)."""
    for part in parts:
        storage.append_rows(part, landing)
        run_stream(spark.readStream.schema(SCHEMAS[table]).parquet(landing))


def split(df, column, cuts):
    parts, prev = [], None
    for c in list(cuts) + [None]:
        cond = F.lit(True)
        if prev is not None:
            cond = cond & (F.col(column) >= F.lit(prev))
        if c is not None:
            cond = cond & (F.col(column) < F.lit(c))
        parts.append(df.where(cond))
        prev = c
    return parts


@pytest.fixture(scope="module")
def events(spark, odd_dir):
    return read_table(spark, odd_dir, "user_events").cache()


def ingest_cuts(events):
    lo, hi = events.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    step = (hi - lo) / 4
    return [lo + step, lo + 2 * step, lo + 3 * step]


def test_rollup_stream_equals_batch_and_restart_adds_nothing(spark, events):
    run = new_run_dir(spark, "test_rollup_stream")
    parts = split(events, "ingested_at", ingest_cuts(events))
    land_and_run(spark, parts + [events.limit(0)], "user_events", f"{run}/landing",
                 lambda s: rollup_stream.run_rollup_stream(spark, s, f"{run}/state", f"{run}/cp"))
    want = sorted(tuple(r) for r in rollup.daily_rollup(events).collect())
    assert sorted(tuple(r) for r in rollup_stream.read_rollup(spark, f"{run}/state").collect()) == want


def test_cohort_state_moves_with_late_events(spark):
    base = dt.datetime(2025, 4, 10, 8)

    def rows(specs):
        return spark.createDataFrame([(u, "login", 0, t, t) for u, t in specs], SCHEMAS["user_events"])

    run = new_run_dir(spark, "test_cohort_late")
    batches = [
        rows([(1, base), (2, base)]),
        rows([(1, base + dt.timedelta(days=9)), (2, base + dt.timedelta(days=3))]),
        rows([(1, base + dt.timedelta(days=2)), (2, base - dt.timedelta(days=5))]),
    ]
    land_and_run(spark, batches, "user_events", f"{run}/landing",
                 lambda s: cohort_stream.run_cohort_stream(spark, s, f"{run}/flags", f"{run}/cp"))
    got = {r.user_id: (r.cohort_date, r.has_returned) for r in cohort_stream.read_current_flags(spark, f"{run}/flags").collect()}
    assert got == {1: (base.date(), 1), 2: ((base - dt.timedelta(days=5)).date(), 1)}


def test_audit_stream_equals_batch(spark, odd_dir):
    users = read_table(spark, odd_dir, "app_users")
    edits = read_table(spark, odd_dir, "app_user_edits")
    top = edits.agg(F.max("edit_id")).first()[0]
    run = new_run_dir(spark, "test_audit_stream")
    parts = split(edits, "edit_id", [top // 5, top // 2, top - 3])
    land_and_run(spark, parts, "app_user_edits", f"{run}/landing",
                 lambda s: audit_stream.run_audit_stream(spark, users, s, f"{run}/audit", f"{run}/images", f"{run}/cp"))
    got = sorted(map(tuple, audit_stream.read_audit(spark, f"{run}/audit").collect()), key=repr)
    want = sorted(map(tuple, audit.audit_changes(users, edits).collect()), key=repr)
    assert got == want
