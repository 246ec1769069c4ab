"""JSON document sources: JSON Lines and files holding one JSON array of documents.

Documents may lack fields; reading with the collection's explicit (union) schema turns every
absent field, and every absent nested struct, into null. Whole numbers in a double field
(``40`` for ``40.0``) are read as doubles. JSON Lines files split across tasks; a multi-line
array file is parsed by one task, so large collections should be spread over many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LINES = "lines"
ARRAY = "array"


def read_documents(spark: SparkSession, path: str, schema: StructType, layout: str = LINES) -> DataFrame:
    """Read JSON documents under ``path`` with ``schema``.

    ``layout`` is ``"lines"`` (one document per line) or ``"array"`` (each file one JSON array,
    possibly spread over many lines). An array file must hold exactly one JSON value: Spark's
    multi-line reader stops after the first, so a second array in the same file is not read.
    """
    if layout not in (LINES, ARRAY):
        raise ValueError(f"unknown layout {layout!r}")
    return (
        spark.read.schema(schema)
        .option("multiLine", layout == ARRAY)
        .option("mode", "FAILFAST")
        .json(path)
    )


def write_documents(df: DataFrame, path: str) -> str:
    """Write documents as JSON Lines with null fields left out and ISO-8601 UTC times."""
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "true")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .json(path)
    )
    return path
