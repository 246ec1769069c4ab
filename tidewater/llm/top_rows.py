"""The first rows of each group, found without bringing a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 256


def first_rows(df: DataFrame, groups: list[str], order: list[Column], most: int) -> DataFrame:
    """Up to ``most`` rows of each group in the given order, with their ``rank`` from 1.

    Each group is first cut down in PARTS parts, so the last sort sees PARTS * ``most`` of its rows at most.
    Ties beyond ``order`` are broken at random.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(PARTS))
    some = df.withColumn("_part", part).withColumn("rank", F.row_number().over(Window.partitionBy(*groups, "_part").orderBy(*order)))
    some = some.where(F.col("rank") <= most).drop("_part", "rank")
    return some.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= most)
