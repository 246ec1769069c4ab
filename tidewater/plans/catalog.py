"""Jobs on the drinks catalog: lookups, edits written as new snapshots, JSON loads, clustered layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import catalog
from tidewater.plans import storage
from tidewater.session import new_run_dir
from tidewater.sources import documents
from tidewater.sources.tables import SCHEMAS, read_table


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def top_rated_wines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wines of the catalog rated above 4.7 by the sommelier."""
    return catalog.top_rated_wines(_products(spark, data_dir))


def name_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and price of every catalog document."""
    return catalog.name_and_price(_products(spark, data_dir))


def distinct_countries_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct countries of origin in the catalog."""
    return catalog.distinct_countries(_products(spark, data_dir))


def beer_avg_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average beer price per country, highest first."""
    return catalog.avg_price_by_country(_products(spark, data_dir), "beer")


def find_first_product_report(spark: SparkSession, data_dir: str, product_name: str | None = None) -> DataFrame:
    """The smallest-_id document with a name (by default the name of the first beer), or no row."""
    products = _products(spark, data_dir)
    name = catalog.first_name_of_type(products) if product_name is None else product_name
    return catalog.find_first(products, name)


def _snapshot(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = storage.write_snapshot(df, new_run_dir(spark, job))
    return spark.read.parquet(path).select(*df.columns)


def update_one_price_job(spark: SparkSession, data_dir: str, product_name: str | None = None, new_price: float = catalog.DEFAULT_NEW_PRICE) -> DataFrame:
    """Reprice one document and write the catalog as a new snapshot."""
    return _snapshot(spark, catalog.update_one_price(_products(spark, data_dir), product_name, new_price), "catalog_reprice")


def set_stock_job(spark: SparkSession, data_dir: str, stock: int = catalog.DEFAULT_STOCK) -> DataFrame:
    """Add a constant stock field to every document, written as a new snapshot."""
    return _snapshot(spark, catalog.set_field(_products(spark, data_dir), "stock", stock), "catalog_stock")


def write_with_deletions(spark: SparkSession, kept: DataFrame, obs, path: str) -> int:
    """Write ``kept`` as a snapshot at ``path`` and a small JSON report of how many rows were deleted."""
    storage.write_snapshot(kept, path)
    deleted = int(next(iter(obs.get.values())) or 0)
    report = spark.createDataFrame([(deleted,)], "deleted_documents long")
    report.coalesce(1).write.mode("overwrite").json(f"{path}_report")
    return deleted


def delete_unavailable_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove unavailable documents, report how many went, and return the new snapshot."""
    kept, obs = catalog.delete_unavailable(_products(spark, data_dir))
    path = new_run_dir(spark, "catalog_delete")
    write_with_deletions(spark, kept, obs, path)
    return spark.read.parquet(path).select(*catalog.PRODUCT_COLUMNS)


def catalog_edit_script_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice one, add stock to all, delete unavailable - in that order - as one new snapshot."""
    repriced = catalog.update_one_price(_products(spark, data_dir))
    stocked = catalog.set_field(repriced, "stock", catalog.DEFAULT_STOCK)
    kept, obs = catalog.delete_unavailable(stocked)
    path = new_run_dir(spark, "catalog_edit_script")
    write_with_deletions(spark, kept, obs, path)
    return spark.read.parquet(path).select(*catalog.PRODUCT_COLUMNS, "stock")


def clustered_write(df: DataFrame, path: str, column: str = "name", max_records_per_file: int = 0, lookup_columns: tuple[str, ...] = ("_id",)) -> str:
    """Write ``df`` range-clustered and sorted by ``column`` so name filters skip most files and row groups.

    ``lookup_columns`` are those that the order doesn't serve: each row group has a Bloom filter of their
    values, by which a search for one value skips nearly all groups without it.
    """
    writer = catalog.cluster_by(df, column).write.mode("overwrite").option("parquet.bloom.filter.adaptive.enabled", "true")
    for lookup in lookup_columns:
        # A column that is all in a dictionary has no Bloom filter.
        writer = writer.option(f"parquet.bloom.filter.enabled#{lookup}", "true").option(f"parquet.enable.dictionary#{lookup}", "false")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    return path


def clustered_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the catalog clustered by name and return it as read back."""
    path = clustered_write(_products(spark, data_dir), new_run_dir(spark, "catalog_clustered"))
    return spark.read.schema(SCHEMAS["products"]).parquet(path)


def load_catalog_json(spark: SparkSession, json_path: str, collection_path: str, layout: str = documents.ARRAY) -> DataFrame:
    """Append catalog documents from JSON (arrays or lines) to the collection table over the union schema."""
    docs = documents.read_documents(spark, json_path, SCHEMAS["products"], layout)
    storage.append_rows(docs, collection_path)
    return spark.read.schema(SCHEMAS["products"]).parquet(collection_path)


def deletion_report(spark: SparkSession, path: str) -> int:
    """Deleted-document count recorded by ``write_with_deletions`` for the snapshot at ``path``."""
    row = spark.read.schema("deleted_documents long").json(f"{path}_report").first()
    return int(row[0]) if row else 0
