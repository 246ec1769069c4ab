"""Trailing users, account profiles and versions, undone changes, the login relay and the replica check."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.operators import activity, audit, history, rollup
from tidewater.plans import audit as audit_jobs
from tidewater.plans import storage
from tidewater.session import new_run_dir
from tidewater.sources.tables import read_table

T0 = dt.datetime(2025, 3, 1)
USERS = "id long, name string, email string, role string, updated_at timestamp"
EDITS = "edit_id long, id long, op string, name string, email string, role string, updated_at timestamp, changed_at timestamp, changed_by string"


def test_trailing_users_equal_a_count_of_every_window(spark):
    draw = random.Random(2)
    days = [d for d in range(90) if d % 11 < 5 or d == 60]  # with gaps
    rows = [(draw.randrange(25), T0 + dt.timedelta(days=draw.choice(days), seconds=draw.randrange(86400))) for _ in range(220)]
    rows += [*rows[:5], (None, T0 + dt.timedelta(days=200)), (1, None)]
    got = activity.trailing_active_users(spark.createDataFrame(rows, "user_id long, event_time timestamp"), (1, 7, 30)).collect()
    seen = {(u, t.date()) for u, t in rows if t}
    users = lambda day, n: len({u for u, d in seen if u is not None and 0 <= (day - d).days < n})
    assert Counter(map(tuple, got)) == Counter((d, *(users(d, n) for n in (1, 7, 30))) for d in {d for _, d in seen})


def test_profiles_add_up_to_the_rollup(spark, small_dir):
    users, edits, events, docs = (read_table(spark, small_dir, t) for t in ("app_users", "app_user_edits", "user_events", "event_docs"))
    accounts = audit.current_users(users, edits)
    profiles = activity.account_profiles(accounts, events, docs)
    totals = profiles.agg(F.sum("total_points"), F.sum("total_actions"), F.sum(F.col("has_account").cast("int")), F.count_distinct("user_id"), F.count("*")).first()
    rolled = rollup.daily_rollup(events).agg(F.sum("total_points"), F.sum("total_actions")).first()
    assert tuple(totals)[:3] == (*rolled, accounts.count()) and totals[3] == totals[4]


def edited(spark, n: int = 400):
    """A made-up account table and change feed: account 1 has half of all edits, and is deleted and inserted again."""
    draw, state, rows = random.Random(5), {i: ["a", None, "DE"] for i in range(1, 7)}, []
    users = [(i, *fields, T0) for i, fields in state.items()]
    for edit in range(1, n + 1):
        id_ = 1 if edit % 2 else draw.randrange(2, 9)
        op = "I" if id_ not in state else "D" if draw.random() < 0.06 else "U"
        fields = state.get(id_) or ["new", "n@x", None]
        if op == "U":
            fields = [draw.choice(["a", "b", None]) if draw.random() < 0.4 else x for x in fields]
        rows.append((edit, id_, op, *fields, T0, T0 + dt.timedelta(minutes=edit // 2), draw.choice(["ann", "bob"])))
        state.pop(id_, None)
        if op != "D":
            state[id_] = fields
    return spark.createDataFrame(users, USERS), spark.createDataFrame(rows, EDITS), users, rows


def test_versions_give_the_accounts_of_every_moment(spark):
    users, edits, start, rows = edited(spark)
    versions = history.account_history(users, edits, chunk=16).checkpoint()
    assert Counter(map(tuple, versions.collect())) == Counter(map(tuple, history.account_history(users, edits).collect()))
    current = audit.current_users(users, edits).select("id", *audit.TRACKED)
    assert Counter(map(tuple, versions.where("valid_to is null").select("id", *audit.TRACKED).collect())) == Counter(map(tuple, current.collect()))
    for minute in (-1, 0, 33, 150, 400):
        at, state = T0 + dt.timedelta(minutes=minute), {i: tuple(f) for i, *f, _ in start}
        for _, id_, op, *fields, _, changed_at, _ in rows:
            if changed_at <= at:
                state.pop(id_, None)
                if op != "D":
                    state[id_] = tuple(fields)
        assert {r[0]: tuple(r)[1:] for r in history.accounts_as_of(versions, at).collect()} == state
    numbers = {r.id: (r.n, r.top) for r in versions.groupBy("id").agg(F.count("*").alias("n"), F.max("version").alias("top")).collect()}
    assert all(n == top for n, top in numbers.values()) and numbers[1][0] > 50


def test_undo_takes_back_the_last_series_only_and_is_logged(spark):
    at = lambda m: T0 + dt.timedelta(minutes=m)
    users = spark.createDataFrame([(1, "a", None, "DE", T0), (2, "x", "x@x", "QA", T0), (3, "k", None, None, T0)], USERS)
    feed = [
        (1, 1, "U", "b", None, "DE", T0, at(1), "ann"),
        (2, 1, "U", "c", None, "DE", T0, at(2), "bob"),
        (3, 1, "U", "d", "d@d", "DE", T0, at(3), "ann"),
        (4, 1, "U", "e", "d@d", "DE", T0, at(4), "ann"),
        (5, 2, "U", "y", "x@x", None, T0, at(5), "ann"),
        (6, 2, "U", "z", "x@x", None, T0, at(6), "bob"),
        (7, 3, "U", "l", None, None, T0, at(7), "ann"),
        (8, 3, "D", "l", None, None, T0, at(8), "bob"),
    ]
    edits, run = spark.createDataFrame(feed, EDITS), new_run_dir(spark, "test_undo")
    accounts = spark.read.parquet(storage.write_snapshot(audit.current_users(users, edits), f"{run}/accounts"))
    storage.overwrite_partitions(audit.audit_changes(users, edits).withColumn("run_id", F.lit("feed")), f"{run}/log", ["run_id"])
    want = [(1, "c", None, "DE", T0), (2, "z", "x@x", "QA", T0)]
    for _ in range(2):  # a rerun gives the same
        out = audit_jobs.undo_and_log(spark, accounts, f"{run}/undone", f"{run}/log", "ann", at(60), "carol")
        assert sorted(map(tuple, out.collect())) == want
        logged = spark.read.parquet(f"{run}/log").where("changed_by = 'carol'").collect()
        assert {(r.user_id, r.field_changed, r.old_value, r.new_value) for r in logged} == {(1, "name", "e", "c"), (1, "email", "d@d", None), (2, "role", None, "QA")}
        assert sorted(r.edit_id for r in logged) == [8, 9, 10]  # after the log's highest, 7
    again = audit_jobs.undo_and_log(spark, out, f"{run}/redone", f"{run}/log", "carol", at(61), "dora")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, accounts.collect()))
    same = audit_jobs.undo_and_log(spark, accounts, f"{run}/same", f"{run}/log", "nobody", at(62))
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, accounts.collect()))


def check(relay, want):
    rows = relay.replica().collect()
    assert Counter((r.username, r.event_time) for r in rows) == want and len({r.id for r in rows}) == len(rows)
    flags = Counter(r.sent_to_kafka for r in relay.outbox().collect())
    assert flags[False] == 0 and flags[None] == 3
    assert relay.spark.read.parquet(relay.path("rejects")).count() == 1
