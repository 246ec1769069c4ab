"""Sequence operators: the previous row of a key without one task per key, and dense new ids.

``previous_row`` is ``lag`` over (key ordered by a numeric sequence) that stays balanced when one
key holds a large share of the rows. Rows are windowed per (key, chunk of the sequence) instead of
per key, so a hot key spreads over many tasks; the first row of each chunk then takes the last
row of the key's preceding non-empty chunk from a small per-chunk table (one row per chunk).

``with_dense_ids`` numbers rows base+1, base+2, ... without a global window: the input is
checkpointed so its partitions are fixed, rows are counted per partition, and each partition
starts after the rows of the partitions before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import shared_root

DEFAULT_CHUNK = 1 << 16
FIRST_SEQ = -(1 << 63)  # sorts before every real sequence value


def previous_row(df: DataFrame, key: str, order: str, columns: list[str], out: str = "prev", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add struct column ``out``: ``columns`` of the row with the same ``key`` and the next-smaller ``order``.

    ``order`` must be a unique integer sequence within a key. The first row of a key gets null.
    ``chunk`` is a width in sequence values; for a dense sequence (such as an edit counter) a
    chunk holds at most ``chunk`` rows of one key, so the default bounds every window task.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)).cast("long"))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(order)
    local = chunked.withColumn("_local_prev", F.lag(payload).over(in_chunk)).withColumn(
        "_first_in_chunk", F.row_number().over(in_chunk) == 1
    )
    last_of_chunk = chunked.groupBy(key, "_chunk").agg(F.max_by(payload, F.col(order)).alias("_last"))
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    carried = last_of_chunk.select(key, "_chunk", F.lag("_last").over(by_chunk).alias("_carry"))
    joined = local.join(carried, [key, "_chunk"], "left")
    return joined.withColumn(
        out, F.when(F.col("_first_in_chunk"), F.col("_carry")).otherwise(F.col("_local_prev"))
    ).drop("_chunk", "_local_prev", "_first_in_chunk", "_carry")


def next_row_and_count(
    df: DataFrame, key: str, order: str, columns: list[str], counted: Column, out: str = "next", count: str = "count", chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """Add struct ``out``, ``columns`` of the row with the next-larger ``order`` of the same ``key``, and
    ``count``, the rows of the key up to this one for which ``counted`` holds.

    As in ``previous_row``, ``order`` is unique within a key and a window holds one chunk of it.
    """
    payload, one = F.struct(*columns), counted.cast("long")
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)).cast("long"))
    in_chunk, by_chunk = Window.partitionBy(key, "_chunk").orderBy(order), Window.partitionBy(key).orderBy("_chunk")
    local = chunked.withColumns({"_next": F.lead(payload).over(in_chunk), "_count": F.sum(one).over(in_chunk)})
    chunks = chunked.groupBy(key, "_chunk").agg(F.min_by(payload, order).alias("_first"), F.sum(one).alias("_n"))
    carried = chunks.select(key, "_chunk", F.lead("_first").over(by_chunk).alias("_carry"), (F.sum("_n").over(by_chunk) - F.col("_n")).alias("_before"))
    joined = local.join(carried, [key, "_chunk"], "left")
    return joined.withColumns({out: F.coalesce("_next", "_carry"), count: F.col("_count") + F.col("_before")}).drop(
        "_chunk", "_next", "_count", "_carry", "_before"
    )


def with_dense_ids(df: DataFrame, base: int, id_col: str = "id") -> DataFrame:
    """Number the rows of ``df`` ``base + 1 .. base + n``.

    The input is checkpointed to the shared checkpoint folder first, so recomputing a lost
    partition yields the same rows in the same order and therefore the same ids.
    """
    shared_root(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    tagged = fixed.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_index", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start")
    ).fillna(0, ["_start"])
    return (
        tagged.join(F.broadcast(starts), "_part")
        .withColumn(id_col, (F.lit(int(base)) + F.col("_start") + F.col("_index") + F.lit(1)).cast("long"))
        .drop("_mid", "_part", "_index", "_start")
    )
