"""Snapshot and partition writes shared by the jobs.

Edits never overwrite the path they read: each edit writes a new snapshot folder and later steps
read that folder. Repeatable appends write into partitions keyed by their batch, with dynamic
partition overwrite, so a retried batch replaces exactly its own files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_snapshot(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    fmt: str = "parquet",
) -> str:
    """Write ``df`` as a complete new table at ``path`` (replacing what a previous run left there)."""
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], sort_within: list[str] | None = None) -> str:
    """Replace only the partitions of ``path`` that ``df`` has rows for; others stay."""
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Append ``df`` to the table at ``path``; repeated rows are kept."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet snapshot, with an explicit schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (checked through the JVM's Hadoop client)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make the folder ``path`` if there is none, so that a stream can watch it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing holding rows was written there yet.

    An append or partition overwrite of an empty DataFrame leaves a folder without data files;
    such a folder reads as no table, like a missing one.
    """
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``path`` with ``schema`` (partition columns included); an absent or empty table gives no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
