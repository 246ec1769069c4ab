"""Change audit, CSV export, the login outbox and message validation on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from tidewater.operators import audit
from tidewater.operators.sequence import previous_row, with_dense_ids
from tidewater.plans import audit as audit_jobs
from tidewater.session import new_run_dir
from tidewater.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 3, 1, 9, 0, 0)


def users_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["app_users"])


def edits_df(spark, rows):
    """rows: (edit_id, id, op, name, email, role)."""
    full = [(e, i, op, n, m, r, T0, T0 + dt.timedelta(minutes=e), "editor") for e, i, op, n, m, r in rows]
    return spark.createDataFrame(full, SCHEMAS["app_user_edits"])


def test_single_rename_logs_one_row(spark):
    users = users_df(spark, [(1, "Ann", "ann@example.test", "DE", T0), (2, "Bob", "bob@example.test", "DA", T0)])
    updated = audit.update_where(users, "name", "INSERT_name", "role", "DA")
    assert {r.id: (r.name, r.updated_at) for r in updated.collect()} == {1: ("Ann", T0), 2: ("INSERT_name", T0)}
    rows = audit.update_audit_rows(users, "name", "INSERT_name", "role", "DA", T0, "editor").collect()
    assert [(r.user_id, r.field_changed, r.old_value, r.new_value) for r in rows] == [(2, "name", "Bob", "INSERT_name")]
    again = audit.update_where(updated, "name", "INSERT_name", "role", "DA")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, updated.collect()))


def test_update_job_numbers_log_rows_after_existing(spark):
    users = users_df(spark, [(i, f"n{i}", None, "DA" if i % 2 else "da", T0) for i in range(1, 11)])
    run = new_run_dir(spark, "test_update")
    audit_jobs.update_and_log(spark, users, f"{run}/a1", f"{run}/log", "role", "QA", "role", "DA", T0)
    audit_jobs.update_and_log(spark, users, f"{run}/a2", f"{run}/log", "email", "x@example.test", "role", "da", T0)
    log = spark.read.parquet(f"{run}/log").collect()
    assert sorted(r.id for r in log) == list(range(1, 11))
    assert sorted(r.user_id for r in log if r.field_changed == "role") == [1, 3, 5, 7, 9]
    audit_jobs.update_and_log(spark, users, f"{run}/a1", f"{run}/log", "role", "QA", "role", "DA", T0)
    assert sorted(spark.read.parquet(f"{run}/log").collect()) == sorted(log)  # a rerun changes nothing


def test_audit_changes_null_safe_per_field(spark):
    users = users_df(spark, [(1, "Ann", None, "DE", T0), (2, "Bob", "b@example.test", None, T0)])
    edits = edits_df(spark, [
        (1, 1, "U", "Ann", "a@example.test", "DE"),        # null -> value
        (2, 2, "U", "Bob", None, None),                    # value -> null; null -> null
        (3, 1, "U", "Ann", "a@example.test", "DE"),        # no-op
        (4, 3, "I", "Cy", "c@example.test", "QA"),         # insert
        (5, 3, "U", "Cyd", "C@example.test", "qa"),        # all three fields
        (6, 2, "D", "Bob", None, None),                    # delete
        (7, 9, "U", "Zed", None, None),                    # unknown account
    ])
    got = sorted((r.edit_id, r.user_id, r.field_changed, r.old_value, r.new_value) for r in audit.audit_changes(users, edits).collect())
    assert got == [
        (1, 1, "email", None, "a@example.test"),
        (2, 2, "email", "b@example.test", None),
        (5, 3, "email", "c@example.test", "C@example.test"),
        (5, 3, "name", "Cy", "Cyd"),
        (5, 3, "role", "QA", "qa"),
    ]
    current = {r.id: (r.name, r.email, r.role) for r in audit.current_users(users, edits).collect()}
    assert current == {1: ("Ann", "a@example.test", "DE"), 3: ("Cyd", "C@example.test", "qa"), 9: ("Zed", None, None)}


def test_previous_row_matches_pandas_on_a_hot_key(spark):
    rng = random.Random(7)
    rows = [(0 if rng.random() < 0.4 else rng.randint(1, 20), seq, f"v{seq}") for seq in rng.sample(range(1, 5000), 1500)]
    df = spark.createDataFrame(rows, "k long, seq long, v string")
    got = {r.seq: (r.prev.v if r.prev else None) for r in previous_row(df, "k", "seq", ["v"], chunk=64).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "seq", "v"]).sort_values(["k", "seq"])
    pdf["prev"] = pdf.groupby("k")["v"].shift(1)
    want = {s: (None if pd.isna(p) else p) for s, p in zip(pdf["seq"], pdf["prev"])}
    assert got == want


def test_dense_ids_are_contiguous(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id").alias("x"))
    got = sorted(r.id for r in with_dense_ids(df, 41, "id").collect())
    assert got == list(range(42, 1042))


def test_export_windows_and_csv_round_trip(spark):
    run_date = dt.date(2025, 6, 15)
    times = [
        dt.datetime(2025, 6, 13, 0, 0, 0), dt.datetime(2025, 6, 13, 0, 0, 1), dt.datetime(2025, 6, 14, 0, 0, 0),
        dt.datetime(2025, 6, 14, 23, 59, 59, 123456), dt.datetime(2025, 6, 15, 0, 0, 0),
    ]
    values = ['a, "quoted" value', "line\nbreak", "  padded  ", None, "Ёлка é"]
    rows = [(i + 1, 100 + i, t, "ops", "name", values[i], values[-1 - i]) for i, t in enumerate(times)]
    rows.append((9, 200, times[3], "ops", "email", "", "x" * 3000))
    log = spark.createDataFrame(rows, SCHEMAS["users_audit"])
    out = new_run_dir(spark, "test_export")
    two_days = audit_jobs.read_export(spark, audit_jobs.export_audit(log, out, run_date, "two_days"))
    assert sorted(r.id for r in two_days.collect()) == [2, 3, 4, 9]
    assert sorted(map(tuple, two_days.collect())) == sorted(tuple(r) for r in rows if r[0] in (2, 3, 4, 9))
    yesterday = audit_jobs.read_export(spark, audit_jobs.export_audit(log, out, run_date, "yesterday"))
    assert sorted(r.id for r in yesterday.collect()) == [3, 4, 9]
    assert sorted(r.id for r in two_days.collect()) == [2, 3, 4, 9]  # both exports of a date exist


def logins_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["user_logins"])


# Message values below are made up for the test: broken JSON, wrong types and odd names are deliberate.
MESSAGES = [
    ("logins_ingest", 0, 0, None, "null_value"),
    ("logins_ingest", 0, 1, '{"user": "a", "event": "login", "timestamp": 17', "malformed_json"),
    ("logins_ingest", 0, 2, "{}", "missing_field"),
    ("logins_ingest", 0, 3, '{"event": "login", "timestamp": 1.5}', "missing_field"),
    ("logins_ingest", 0, 4, '{"user": "a", "event": "login", "timestamp": "1.5"}', "wrong_type"),
    ("logins_ingest", 0, 5, '{"user": null, "event": "login", "timestamp": 1.5}', "missing_field"),
    ("logins_ingest", 0, 6, '[1, 2]', "malformed_json"),
    ("logins_ingest", 1, 0, '{"user": "o\\u0027neil \\u0416", "event": "login", "timestamp": 1740819751.8213985, "client": "x"}', None),
    ("logins_outbox", 0, 0, '{"id": 1.5, "username": "u", "event_type": "login", "event_time": 1750000000.0}', "wrong_type"),
    ("logins_outbox", 0, 1, '{"id": 7, "username": "ü", "event_type": "login", "event_time": 1750000000.9}', None),
    ("logins_outbox", 0, 2, '{"id": 99999999999999999999, "username": "u", "event_type": "login", "event_time": 1}', "wrong_type"),
    ("logins_outbox", 0, 3, '{"id": 8, "username": "u", "event_type": "login", "event_time": true}', "wrong_type"),
    ("logins_snapshot", 0, 0, '{"user": "s", "event": "login", "timestamp": 1750000000}', None),
    ("other_topic", 0, 0, "not json", None),
]


def messages_df(spark):
    rows = [(t, p, o, T0, v) for t, p, o, v, _ in MESSAGES]
    return spark.createDataFrame(rows, SCHEMAS["topic_messages"])


def test_previous_row_equals_plain_lag_with_a_third_of_rows_on_one_key(spark):
    from pyspark.sql import Window

    n = 300_000
    df = spark.range(1, n + 1).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 1000 + 100).alias("k"),
        (F.col("id") * 3 + 11).alias("seq"),
        F.concat(F.lit("v"), F.col("id").cast("string")).alias("v"),
    )
    split = previous_row(df, "k", "seq", ["v"]).select("seq", F.col("prev.v").alias("split_prev"))
    plain = df.select("seq", F.lag("v").over(Window.partitionBy("k").orderBy("seq")).alias("plain_prev"))
    joined = split.join(plain, "seq")
    assert joined.count() == n
    assert joined.where(~F.col("split_prev").eqNullSafe(F.col("plain_prev"))).count() == 0


def test_applying_audit_rows_to_the_old_image_gives_the_new_image(spark, odd_dir):
    from tidewater.sources.tables import read_table

    users = read_table(spark, odd_dir, "app_users")
    edits = read_table(spark, odd_dir, "app_user_edits")
    imaged = audit.with_old_images(users, edits).where((F.col("op") == "U") & F.col("old").isNotNull())
    rows = audit.audit_changes(users, edits)
    applied = imaged.select("edit_id", "name", "email", "role", "old")
    for field in audit.TRACKED:
        changes = rows.where(F.col("field_changed") == field).select("edit_id", F.col("new_value").alias(f"set_{field}"), F.lit(True).alias(f"hit_{field}"))
        applied = applied.join(changes, "edit_id", "left")
    mismatches = applied.where(
        ~F.when(F.col("hit_name"), F.col("set_name")).otherwise(F.col("old.name")).eqNullSafe(F.col("name"))
        | ~F.when(F.col("hit_email"), F.col("set_email")).otherwise(F.col("old.email")).eqNullSafe(F.col("email"))
        | ~F.when(F.col("hit_role"), F.col("set_role")).otherwise(F.col("old.role")).eqNullSafe(F.col("role"))
    )
    assert imaged.count() > 0
    assert mismatches.count() == 0


def test_recent_rows_of_any_log_table(spark):
    log = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1)), (2, None), (3, dt.datetime(2025, 1, 3)), (4, dt.datetime(2025, 1, 3)), (5, dt.datetime(2024, 1, 1))],
        "run_id long, finished_at timestamp",
    )
    got = [(r.rank, r.run_id) for r in audit.recent_rows(log, 3, "finished_at", "run_id").collect()]
    assert got == [(1, 2), (2, 3), (3, 4)]
