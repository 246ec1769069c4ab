"""Queries and edits on the drinks catalog, a collection of mixed-shape documents.

Fields that a document lacks are null columns of the union schema. Comparisons are exact:
``type`` must equal 'wine' or 'beer' as stored, and a missing value never matches a filter.
"One" document means the one with the smallest ``_id``; lookups by name return it through a
per-partition top-1, and edits that touch one document join on its id (a one-row side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

PRODUCT_COLUMNS = [
    "_id", "name", "type", "price", "country", "available", "vintage", "region",
    "grape", "rating", "volume", "abv", "tags", "age",
]
DEFAULT_NEW_PRICE = 2.99
DEFAULT_STOCK = 100
SOMMELIER_THRESHOLD = 4.7


def top_rated_wines(products: DataFrame, threshold: float = SOMMELIER_THRESHOLD) -> DataFrame:
    """Wines with a sommelier rating strictly above ``threshold``."""
    return products.where((F.col("type") == F.lit("wine")) & (F.col("rating.sommelier") > F.lit(threshold)))


def name_and_price(products: DataFrame) -> DataFrame:
    """Only the name and price of every document."""
    return products.select("name", "price")


def distinct_countries(products: DataFrame) -> DataFrame:
    """Distinct non-null countries, compared exactly."""
    return products.select("country").where(F.col("country").isNotNull()).distinct()


def avg_price_by_country(products: DataFrame, product_type: str = "beer") -> DataFrame:
    """Mean price per country for one type, highest first; a missing country is its own group."""
    return (
        products.where(F.col("type") == F.lit(product_type))
        .groupBy("country")
        .agg(F.avg("price").alias("avg_price"))
        .orderBy(F.col("avg_price").desc_nulls_last())
    )


def first_name_of_type(products: DataFrame, product_type: str = "beer") -> DataFrame:
    """One-row DataFrame (name) of the smallest-_id document of a type (empty when none)."""
    return (
        products.where(F.col("type") == F.lit(product_type))
        .select("_id", "name")
        .orderBy("_id")
        .limit(1)
        .select("name")
    )


def _name_filter(products: DataFrame, name: str | DataFrame) -> DataFrame:
    if isinstance(name, DataFrame):
        return products.join(F.broadcast(name.select("name").limit(1)), "name", "left_semi")
    return products.where(F.col("name") == F.lit(name))


def find_first(products: DataFrame, name: str | DataFrame) -> DataFrame:
    """The smallest-_id document named exactly ``name``, or no row."""
    return _name_filter(products, name).orderBy("_id").limit(1).select(*products.columns)


def update_one(products: DataFrame, name: str | DataFrame, assignments: dict[str, Column]) -> DataFrame:
    """Apply ``assignments`` to at most one document: the smallest-_id one named ``name``."""
    target = find_first(products, name).select("_id").withColumn("_hit", F.lit(True))
    joined = products.join(F.broadcast(target), "_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        *[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c) for c in products.columns]
    )


def update_one_price(products: DataFrame, name: str | DataFrame | None = None, new_price: float = DEFAULT_NEW_PRICE) -> DataFrame:
    """Reprice one document; by default the one named like the first beer by _id."""
    target = first_name_of_type(products) if name is None else name
    return update_one(products, target, {"price": F.lit(float(new_price)).cast("double")})


def set_field(df: DataFrame, field: str, value, dtype: str = "long") -> DataFrame:
    """Add or overwrite ``field`` with a constant on every row."""
    return df.withColumn(field, F.lit(value).cast(dtype))


def delete_where(df: DataFrame, predicate: Column, name: str = "deleted") -> tuple[DataFrame, Observation]:
    """Rows for which ``predicate`` is not true (null keeps the row), and an observation of how many went.

    The count is collected as a metric of the same pass that produces the rows; read it with
    ``observation.get["deleted"]`` after an action on the returned DataFrame.
    """
    matched = F.coalesce(predicate, F.lit(False))
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.when(matched, F.lit(1))).alias("deleted"))
    return observed.where(~matched), obs


def delete_unavailable(products: DataFrame) -> tuple[DataFrame, Observation]:
    """Documents not marked unavailable, and an observation of how many were removed."""
    return delete_where(products, F.col("available") == F.lit(False), "unavailable")


def cluster_by(df: DataFrame, column: str) -> DataFrame:
    """Range-partition and sort by ``column`` so equal and neighbouring values share files and row groups."""
    return df.repartitionByRange(F.col(column).asc_nulls_first()).sortWithinPartitions(column)


# DuckDB statements of the catalog queries.
PRODUCTS_SQL = "SELECT * FROM products"

TOP_RATED_WINES_SQL = """
SELECT * FROM products WHERE type = 'wine' AND rating.sommelier > 4.7
"""

PRODUCT_NAME_PRICE_SQL = "SELECT name, price FROM products"

DISTINCT_COUNTRIES_SQL = "SELECT DISTINCT country FROM products WHERE country IS NOT NULL"

BEER_AVG_PRICE_SQL = """
SELECT country, avg(price) AS avg_price FROM products WHERE type = 'beer'
GROUP BY country ORDER BY avg_price DESC NULLS LAST
"""

_FIRST_BEER_NAME = "(SELECT name FROM products WHERE type = 'beer' ORDER BY _id LIMIT 1)"
_TARGET_ID = f"(SELECT min(_id) FROM products WHERE name = {_FIRST_BEER_NAME})"

FIND_FIRST_PRODUCT_SQL = f"""
SELECT * FROM products WHERE _id = {_TARGET_ID}
"""

_COLS_EXCEPT_PRICE = "_id, name, type"
_COLS_AFTER_PRICE = "country, available, vintage, region, grape, rating, volume, abv, tags, age"

UPDATE_ONE_PRICE_SQL = f"""
SELECT {_COLS_EXCEPT_PRICE},
       CASE WHEN _id = {_TARGET_ID} THEN 2.99 ELSE price END AS price,
       {_COLS_AFTER_PRICE}
FROM products
"""

SET_STOCK_SQL = "SELECT *, CAST(100 AS BIGINT) AS stock FROM products"

DELETE_UNAVAILABLE_SQL = "SELECT * FROM products WHERE available IS DISTINCT FROM false"

CATALOG_EDIT_SCRIPT_SQL = f"""
SELECT {_COLS_EXCEPT_PRICE},
       CASE WHEN _id = {_TARGET_ID} THEN 2.99 ELSE price END AS price,
       {_COLS_AFTER_PRICE}, CAST(100 AS BIGINT) AS stock
FROM products
WHERE available IS DISTINCT FROM false
"""
