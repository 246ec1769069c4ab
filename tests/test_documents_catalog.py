"""Inactive-user archival and catalog edits on small hand-built collections."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators import archive, catalog
from tidewater.plans import catalog as catalog_jobs
from tidewater.plans import documents as document_jobs
from tidewater.session import new_run_dir
from tidewater.sources import documents
from tidewater.sources.tables import SCHEMAS

AS_OF = dt.datetime(2025, 7, 1)
FAR_ID = 2**33 + 1

# Made-up members around the bounds at AS_OF: registered over 30 days ago, silent for over 14 days.
MEMBERS = {  # id: (registered, last event)
    7: ("2025-05-31 23:59:59", "2025-06-16 23:59:59"),  # just past both bounds
    8: ("2025-06-01 00:00:00", "2025-06-10 12:00:00"),  # registered exactly 30 days ago
    9: ("2025-01-15 06:00:00", "2025-06-17 00:00:00"),  # silent for exactly 14 days
    12: ("2025-02-02 10:00:00", "2025-06-30 22:00:00"),  # active
    13: ("2025-03-03 09:00:00", "2025-06-16 08:00:00"),
    FAR_ID: ("2024-09-01 00:00:00", "2025-06-02 00:00:00"),
}


def members(spark, extra=()):
    at = dt.datetime.fromisoformat
    rows = [(f"{u:024x}", u, "login", at(last), (f"m{u}@example.test", at(since))) for u, (since, last) in MEMBERS.items()]
    return spark.createDataFrame(rows + list(extra), SCHEMAS["event_docs"])


def ids(df, col="user_id"):
    return sorted((r[0] for r in df.select(col).collect()), key=lambda v: (v is not None, v))


def test_inactive_users_strict_bounds(spark):
    assert ids(archive.inactive_users(members(spark), AS_OF)) == [7, 13, FAR_ID]


def test_recent_event_without_profile_does_not_protect(spark):
    recent, old = dt.datetime(2025, 6, 29), dt.datetime(2025, 4, 1)
    extra = [
        ("a" * 24, 7, "login", recent, None),  # no profile
        ("b" * 24, 13, "login", recent, ("x@example.test", old)),
        ("c" * 24, 200, "login", old, ("y@example.test", dt.datetime(2025, 6, 20))),  # registered recently
        ("d" * 24, None, "login", old, ("z@example.test", old)),
        ("e" * 24, 201, "login", None, ("w@example.test", old)),
    ]
    docs = members(spark, extra)
    assert ids(archive.inactive_users(docs, AS_OF)) == [7, FAR_ID]
    assert ids(archive.stale_events(docs, AS_OF)) == [None, 7, 13, FAR_ID]


def test_archive_split_is_a_partition_and_rerun_moves_nothing(spark):
    docs = members(spark, [("f" * 24, 7, "logout", dt.datetime(2025, 6, 29), None), ("0" * 24, None, "login", None, None)])
    run = new_run_dir(spark, "test_archive")
    paths = document_jobs.archive_run(spark, docs, f"{run}/w1", f"{run}/archive", f"{run}/reports", f"{run}/live1", AS_OF)
    archived = spark.read.parquet(paths["archive"])
    live = spark.read.parquet(paths["live"])
    assert sorted(ids(archived, "_id") + ids(live, "_id")) == ids(docs, "_id")
    assert set(ids(archived)) == {7, 13, FAR_ID}
    assert "f" * 24 in ids(archived, "_id")
    report = document_jobs.read_report(spark, paths["report"]).collect()
    assert [tuple(r) for r in report] == [("2025-07-01", 3, [7, 13, FAR_ID])]

    again = document_jobs.archive_run(spark, live, f"{run}/w2", f"{run}/archive", f"{run}/reports", f"{run}/live2", AS_OF)
    assert spark.read.parquet(again["archive"]).count() == archived.count()
    rerun_report = document_jobs.read_report(spark, again["report"]).collect()
    assert [tuple(r) for r in rerun_report] == [("2025-07-01", 0, [])]
    assert spark.read.parquet(again["live"]).count() == live.count()


def test_empty_report(spark):
    report = archive.archive_report(members(spark).limit(0).select("user_id"), AS_OF).collect()
    assert [tuple(r) for r in report] == [("2025-07-01", 0, [])]


def test_event_docs_json_round_trip(spark, odd_dir):
    from tidewater.sources.tables import read_table

    docs = read_table(spark, odd_dir, "event_docs")
    run = new_run_dir(spark, "test_docs_json")
    documents.write_documents(docs.repartition(3), f"{run}/json")
    loaded = document_jobs.load_event_docs(spark, f"{run}/json", f"{run}/collection")
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, docs.collect()))


# Made-up drinks: a beer name held twice, unset and false flags, a rating on the bound of 4.7, a missing price.
CATALOG = [
    ("p10", "Tide Dry", "cider", 6.5, "Poland", True, None, None, None, None, 0.75, 4.5, ["dry"], None),
    ("p11", "Ölkar", "beer", 1.8, "Norway", None, None, None, None, (None, []), 0.33, 4.7, None, None),
    ("p12", "Ölkar", "beer", 2.2, "Norway", True, None, None, None, None, 0.5, 4.7, ["pale", "dry"], None),
    ("p13", "Brack", "beer", 3.1, "Chile", False, None, None, None, None, 0.5, 6.0, [], None),
    ("p14", "Vinha Nova", "wine", 19.0, "Portugal", True, 2021, "Dão", ["Jaen", "Alfrocheiro"], (4.7, [5]), None, None, None, None),
    ("p15", "Clos Gris", "wine", 88.0, "Chile", True, 2011, None, ["País"], (4.75, [4, 5]), None, None, None, None),
    ("p16", "Oak Nine", "whisky", None, "Japan", False, None, None, None, None, None, 40.0, None, 9),
]


@pytest.fixture()
def products(spark):
    return spark.createDataFrame(CATALOG, SCHEMAS["products"])


def test_catalog_queries(spark, products):
    assert ids(catalog.top_rated_wines(products), "_id") == ["p15"]
    assert ids(catalog.distinct_countries(products), "country") == ["Chile", "Japan", "Norway", "Poland", "Portugal"]
    avg = [tuple(r) for r in catalog.avg_price_by_country(products).collect()]
    assert avg == [("Chile", 3.1), ("Norway", pytest.approx(2.0))]
    assert catalog.name_and_price(products).columns == ["name", "price"]
    assert ids(catalog.find_first(products, catalog.first_name_of_type(products)), "_id") == ["p11"]
    assert catalog.find_first(products, "No Such Drink").count() == 0


def test_catalog_edit_script_order(spark, products):
    repriced = catalog.update_one_price(products)
    prices = {r._id: r.price for r in repriced.collect()}
    assert prices["p11"] == 2.99 and prices["p12"] == 2.2
    stocked = catalog.set_field(repriced, "stock", 100)
    kept, obs = catalog.delete_unavailable(stocked)
    rows = kept.collect()
    assert sorted(r._id for r in rows) == ["p10", "p11", "p12", "p14", "p15"]
    assert all(r.stock == 100 for r in rows)
    assert obs.get["deleted"] == 2


def test_catalog_job_writes_deletion_report(spark, small_dir):
    from tidewater.sources.tables import read_table

    products = read_table(spark, small_dir, "products")
    kept, obs = catalog.delete_unavailable(products)
    path = new_run_dir(spark, "test_catalog_delete")
    deleted = catalog_jobs.write_with_deletions(spark, kept, obs, path)
    assert deleted == products.where("available = false").count()
    assert catalog_jobs.deletion_report(spark, path) == deleted
    assert spark.read.parquet(path).count() == products.count() - deleted


def test_catalog_json_arrays_and_lines(spark, products):
    run = new_run_dir(spark, "test_catalog_json")
    local = run.replace("file:", "")
    os.makedirs(f"{local}/arrays", exist_ok=True)
    os.makedirs(f"{local}/lines", exist_ok=True)
    docs = []
    for row in CATALOG:
        doc = {k: v for k, v in zip(SCHEMAS["products"].fieldNames(), row) if v is not None}
        if "rating" in doc:
            doc["rating"] = {k: v for k, v in zip(["sommelier", "users"], doc["rating"]) if v is not None}
        if doc.get("abv") == 40.0:
            doc["abv"] = 40
        docs.append(doc)
    with open(f"{local}/arrays/part-0.json", "w", encoding="utf-8") as fh:
        json.dump(docs[:3], fh, indent=2)
    with open(f"{local}/arrays/part-1.json", "w", encoding="utf-8") as fh:
        json.dump(docs[3:], fh, indent=2)
    with open(f"{local}/lines/part-0.json", "w", encoding="utf-8") as fh:
        fh.write("\n".join(json.dumps(d) for d in docs))
    want = sorted(map(tuple, products.collect()))
    for layout in ("array", "lines"):
        loaded = documents.read_documents(spark, f"{local}/{layout}s" if layout == "array" else f"{local}/lines", SCHEMAS["products"], layout)
        assert sorted(map(tuple, loaded.collect())) == want


def test_clustered_write_lets_name_filters_skip_files(spark, mid_dir):
    from tidewater.sources.tables import read_table

    products = read_table(spark, mid_dir, "products")
    path = catalog_jobs.clustered_write(products, new_run_dir(spark, "test_clustered"), max_records_per_file=20)
    stored = spark.read.parquet(path)
    assert stored.count() == products.count()
    name = products.orderBy("_id").first().name
    files = stored.where(stored.name == name).selectExpr("input_file_name() AS f").distinct().count()
    total = stored.selectExpr("input_file_name() AS f").distinct().count()
    assert files <= 2 < total


def test_lookups_by_another_column_skip_row_groups(spark, mid_dir):
    from tidewater.sources.tables import read_table

    products, wanted = read_table(spark, mid_dir, "products"), read_table(spark, mid_dir, "products").first()._id

    def rows_read(lookup_columns):
        path = catalog_jobs.clustered_write(products, new_run_dir(spark, "test_lookup"), max_records_per_file=20, lookup_columns=lookup_columns)
        found = spark.read.parquet(path).where(F.col("_id") == wanted)
        assert [r._id for r in found.collect()] == [wanted]
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert rows_read(("_id",)) <= 60 < rows_read(()) // 2
