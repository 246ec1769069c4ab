"""Intermediate tables of one run, in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts the lineage: a lost executor makes later steps reread files, not repeat
earlier steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_run_dir


class Workspace:
    """The tables that one run writes; it can remove those again, and no others."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job)
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(self, df: DataFrame, name: str, *folders: str) -> DataFrame:
        """Write ``df`` as a new table and return it as read back; an empty one keeps its columns.

        The table has a folder for each value of the columns ``folders``.
        """
        df.write.mode("errorifexists").partitionBy(*folders).parquet(self.path(name))
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def remove(self, *names: str) -> None:
        """Remove tables that this run has saved and no longer reads."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            if name in self._written:
                path = jvm.org.apache.hadoop.fs.Path(self.path(name))
                path.getFileSystem(conf).delete(path, True)
                self._written.discard(name)
