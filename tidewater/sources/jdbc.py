"""Relational sources and sinks over JDBC.

Reads are split into ``num_partitions`` range queries on a numeric column, so a large table is
fetched by many tasks in parallel; filters and column selections on the returned DataFrame are
pushed into the database's WHERE clause and SELECT list. Appends are batched (``batchsize`` rows
per round trip). A plain JDBC append is at-least-once when a task is retried, so
``append_new_rows`` first drops rows whose key the table already holds.

The JDBC driver of the database must be on Spark's classpath. These functions are not exercised
by this package's tests, which run without a database server.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tidewater.streaming.common import run_available


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicate: Column | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """Read ``table``; with a partition column, as ``num_partitions`` parallel range reads."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetchsize)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    return df.where(predicate) if predicate is not None else df


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    batchsize: int = 10_000,
    column_types: str | None = None,
) -> None:
    """Write ``df`` to ``table``; ``column_types`` declares column types when the table is created."""
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table).option("batchsize", batchsize)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def append_new_rows(spark: SparkSession, df: DataFrame, url: str, table: str, key: str, properties: dict[str, str] | None = None) -> None:
    """Append the rows of ``df`` whose ``key`` the table does not hold yet."""
    held = read_jdbc(spark, url, f"(SELECT {key} FROM {table}) held_keys", properties)
    write_jdbc(df.join(held, key, "left_anti"), url, table, "append", properties)


def stream_to_jdbc(spark: SparkSession, stream: DataFrame, url: str, table: str, key: str, checkpoint: str, properties: dict[str, str] | None = None) -> None:
    """Land a stream in a relational table, each micro-batch appended without keys already present."""

    def batch(df: DataFrame, batch_id: int) -> None:
        append_new_rows(spark, df, url, table, key, properties)

    run_available(stream, batch, checkpoint, f"jdbc_{table}")
