"""Embedding groups, web archives and URL lists, against plain versions and on odd rows."""

from __future__ import annotations

import datetime as dt
import math
from base64 import b32encode
from hashlib import sha1

import numpy as np
import pytest

from tidewater.llm.url_filter import filter_captures
from tidewater.llm.vector_join import similar_vectors
from tidewater.llm.web_archive import CHUNK, archived_pages, read_archives, write_archives
from tidewater.llm.workspace import Workspace


def test_vector_groups_equal_all_comparisons(spark):
    """Made-up vectors: near and exact copies, other labels, and ones that can't be compared."""
    draw = np.random.default_rng(1)
    base = draw.normal(size=(60, 8))
    rows = [(i, (base[i % 60] + draw.normal(size=8) * (i % 5) * 0.05).tolist(), i % 2) for i in range(400)]
    rows += [(400, rows[0][1], 0), (401, rows[0][1], None), (402, None, 0), (403, [0.0] * 8, 0), (404, [math.nan] * 8, 0), (405, [None] * 8, 0), (406, [math.inf] * 8, 0), (407, [], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows[:401]]
    links = {i: {j for j, w, other in usable if j != i and other == label and v @ w >= 0.98} for i, v, label in usable}
    root = {i: i for i, *_ in rows}
    for i, others in links.items():
        for j in others:
            a, b = sorted((root[i], root[j]))
            root = {k: a if r == b else r for k, r in root.items()}
    want = {i: (len(links.get(i, ())), root[i], root[i] == i) for i in root}
    for cell_size in (4000, 25):
        got = similar_vectors(vectors, Workspace(spark, "test"), cell_size=cell_size).collect()
        assert {r.vec_id: tuple(r)[1:] for r in got} == want
    assert similar_vectors(vectors.limit(0), Workspace(spark, "test")).count() == 0


def test_archives_give_back_the_pages(spark):
    """Made-up pages: missing and empty html, copies, record separators and a payload of many chunks."""
    html = [None, "", "<p>a</p>", "<p>a</p>", "a\r\n\r\nWARC/1.1\r\n\r\n\r\n", "é" * CHUNK + "x", "é" * CHUNK + "x"]
    pages = spark.createDataFrame([(i + 5, f"http://h/ {i}\n" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archived_pages(pages, Workspace(spark, "test")).collect()}
    payloads = [(h or "").encode() for h in html]
    first = {p: i + 5 for i, p in reversed(list(enumerate(payloads)))}
    for i, p in enumerate(payloads):
        own = first[p] == i + 5
        assert got[i + 5] == (len(p), b32encode(sha1(p).digest()).decode(), "response" if own else "revisit", None if own else first[p])
    chunks = read_archives(write_archives(pages, Workspace(spark, "test"), least_revisit_bytes=10**9)).collect()
    for i, p in enumerate(payloads):
        own = sorted((r.chunk, bytes(r.payload), r.last) for r in chunks if r.record_id == i + 5)
        assert b"".join(x[1] for x in own) == p and [x[2] for x in own] == [False] * (len(own) - 1) + [True]
        assert all(len(x[1]) <= CHUNK for x in own)
    assert archived_pages(pages.limit(0), Workspace(spark, "test")).count() == 0


@pytest.mark.parametrize(
    ("url", "day", "blocked"),
    [
        ("http://x.bad.example/a", "2025-01-09", False),  # before the entry
        ("http://x.bad.example/a", "2025-01-10", True),
        ("HTTPS://BAD.example:80/", "2025-02-28", True),
        ("http://bad.example/", "2025-03-01", False),  # removed on that day
        ("http://bad.example/", "2025-07-01", True),  # listed again
        ("http://ok.bad.example/", "2025-07-01", False),  # a longer entry allows it
        ("http://notbad.example/", "2025-07-01", False),
        (None, "2025-07-01", False),
        ("http://bad.example/", None, False),
    ],
)
def test_lists_hold_as_of_the_fetch(spark, url, day, blocked):
    """The list and the captures are made up for this test."""
    at = lambda x: x and dt.datetime.fromisoformat(x)
    entries = [("bad.example", "block", "2025-01-10"), ("bad.example", "remove", "2025-03-01"), ("bad.example", "block", "2025-06-15"), ("ok.bad.example", "allow", "2025-01-01"), (None, "block", "2025-01-01")]
    dated = spark.createDataFrame([("main", p, v, at(d)) for p, v, d in entries], "list string, pattern string, verdict string, dated timestamp")
    captures = spark.createDataFrame([(1, url, at(day))], "page_id long, url string, fetched_at timestamp")
    assert [r.blocked for r in filter_captures(captures, dated).collect()] == [blocked]


def test_lists_equal_a_look_at_every_entry(spark):
    """Made-up hosts and entries: deep names, a top-level domain, repeated rows, ties and clashing columns."""
    draw = np.random.default_rng(4)
    names = ["a", "b", "example"]
    host = lambda n: ".".join(draw.choice(names, n))
    day = lambda: dt.datetime(2025, 1, 1) + dt.timedelta(days=int(draw.integers(0, 200)))
    entries = [(str(draw.choice(["x", "y"])), host(draw.integers(2, 5)), str(draw.choice(["block", "allow", "remove"])), day()) for _ in range(60)]
    entries += [("x", "a.b.a.b.a.b.a.b", "block", day()), ("x", "org", "block", dt.datetime(2025, 3, 1))]
    captures = [(i, f"http://{host(draw.integers(2, 6))}/p", day(), "m") for i in range(200)]
    captures += [(500, "http://z.a.b.a.b.a.b.a.b/", dt.datetime(2026, 1, 1), "m"), (501, "http://news.org/x", dt.datetime(2025, 3, 1), "m"), (501, "http://news.org/x", dt.datetime(2025, 3, 1), "m")]

    def judged(url, at):
        host, best = url.split("/")[2], None
        for list_, pattern in {e[:2] for e in entries}:
            held = max(((d, v) for l, p, v, d in entries if (l, p) == (list_, pattern) and d <= at), default=(None, "remove"))[1]
            if held != "remove" and f".{host}".endswith(f".{pattern}"):
                best = max(best or (0,), (len(pattern), held == "allow", list_, pattern))
        return (False, None, None) if best is None else (not best[1], *best[2:])

    dated = spark.createDataFrame(entries, "list string, pattern string, verdict string, dated timestamp")
    rows = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, month string")
    got = {r.page_id: (r.blocked, r.list, r.pattern) for r in filter_captures(rows, dated).collect()}
    assert got == {i: judged(url, at) for i, url, at, _ in captures}
    assert got[500][0] and got[501] == (True, "x", "org")
    assert filter_captures(rows.limit(0), dated).count() == 0
    assert not filter_captures(rows, dated.limit(0)).where("blocked").count()


def test_archives_are_read_by_several_tasks(spark):
    pages = spark.range(40).selectExpr("id AS page_id", "'http://h/' AS url", "repeat('x', 100 + int(id)) AS html").repartition(6)
    archives = write_archives(pages, Workspace(spark, "test"))
    tasks = read_archives(archives).selectExpr("spark_partition_id() AS task").distinct().count()
    assert archives.count() == 6 and tasks > 3
