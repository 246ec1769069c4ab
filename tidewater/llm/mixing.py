"""Mix sources to target weights by fitting each source's budget as a subset sum.

Each source takes all of its documents as often as its target allows. The rest of the target is
filled by document length: an even share of every range of lengths, from a seeded start. This misses the
target by less than one document. A bounded knapsack meets it: it chooses anew among a few seeded documents of
the share and a few others, and among more if their lengths can't make up the sum.
Seeded order decides which documents of a length are taken. Only counts by source and length meet
in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shingles import word_counts
from tidewater.llm.workspace import Workspace

EXCHANGED = 8, 512  # documents that the knapsack chooses from, at first and at most, on either side
BUCKETS = 1024  # parts of each length, so that copies of one text are ranked apart
KEY = ["key", "size"]


def mix_sources(
    docs: DataFrame,
    work: Workspace,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """``id_col``, size, source_size, target and taken words, and copies, for each row of ``docs``.

    Sources in code-point order, null last, get the ``weights`` in turn. Together they take
    ``share`` of all words, none above ``most_copies`` times its own; what a source can't use goes
    to the others by weight. A document without words has size 0 and is never taken. Repeated
    rows count one by one. The same rows and seed give the same mix.
    """
    sized = work.save(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(_sized, "id long, source string, size long")
        .withColumn("key", F.concat(F.when(F.col("source").isNull(), "1").otherwise("0"), F.coalesce("source", F.lit(""))))
        .withColumn("order", F.xxhash64(F.lit(seed), "id"))
        .withColumn("bucket", F.pmod(F.col("order"), F.lit(BUCKETS)).cast("int")),
        "sized",
    )
    targets = work.save(source_targets(sized.groupBy("key").agg(F.sum("size").alias("source_size")), weights, share, most_copies), "targets")
    buckets = sized.where("size > 0").groupBy(*KEY, "bucket").agg(F.count("*").alias("n"))
    lengths = buckets.groupBy(*KEY).agg(F.sum("n").alias("n")).join(targets, "key")
    wanted = work.save(lengths.groupBy("key").applyInArrow(lambda rows: _fitted(rows, seed), "key string, size long, extra long"), "wanted")

    upto = Window.partitionBy(*KEY).orderBy("bucket")
    before = buckets.withColumn("before", F.sum("n").over(upto) - F.col("n")).join(wanted, KEY).where("extra > before")
    rank = F.row_number().over(Window.partitionBy(*KEY, "bucket").orderBy("order", "id"))
    chosen = (
        sized.withColumn("rank", rank)
        .join(before.select(*KEY, "bucket", "before", "extra"), [*KEY, "bucket"], "left")
        .join(targets, "key")
        .withColumn("copies", F.when(F.col("size") == 0, 0).otherwise(F.col("whole") + F.coalesce((F.col("before") + F.col("rank") <= F.col("extra")).cast("int"), F.lit(0))))
    )
    return work.save(
        chosen.select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), F.col("copies").cast("int").alias("copies")),
        "mix",
    )


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most_copies: int) -> DataFrame:
    """Add the target and the whole copies to one row for each source (``key``, ``source_size``).

    Sources fill up in the order of their limits by weight: one is full if its limit is below its
    share of what the fuller ones leave over.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy("key")) - 1, F.lit(len(weights))).cast("int")
    limit, weight = F.col("source_size") * most_copies, F.col("weight")
    everywhere = Window.orderBy(limit / weight, "key")
    others = everywhere.rowsBetween(Window.unboundedPreceding, -1)
    all_ = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left: Column = share * F.sum("source_size").over(all_) - F.coalesce(F.sum(limit).over(others), F.lit(0))
    level = left / (F.sum("weight").over(all_) - F.coalesce(F.sum("weight").over(others), F.lit(0.0)))
    levels = sources.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn)).withColumn("level", level)
    open_ = levels.withColumn("level", F.max(F.when(limit > weight * F.col("level"), F.col("level"))).over(all_))
    target = F.least(limit.cast("double"), F.coalesce(weight * F.col("level"), limit.cast("double")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return open_.withColumn("target", target).select("key", "source_size", "target", whole.cast("int").alias("whole"))


def _sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(word_counts(batch.column(2)))], ["id", "source", "size"])


def _fitted(rows: pa.Table, seed: int) -> pa.Table:
    """How many documents of each length a source takes once more, beyond its whole copies."""
    order = np.argsort(rows["size"].to_numpy())
    sizes, counts = rows["size"].to_numpy()[order], rows["n"].to_numpy()[order]
    key, total = rows["key"][0].as_py(), rows["source_size"][0].as_py()
    budget = round(rows["target"][0].as_py() - total * rows["whole"][0].as_py())
    extra = even_share(sizes, counts, budget, np.random.default_rng([seed % 2**64, crc32(key.encode())]))
    return pa.table({"key": pa.array([key] * len(sizes), pa.string()), "size": sizes, "extra": extra})


def even_share(sizes: np.ndarray, counts: np.ndarray, budget: int, draw: np.random.Generator) -> np.ndarray:
    """How many of each size to take for a sum of ``budget``, the same share of every range of the rising ``sizes``."""
    upto = np.floor(np.cumsum(counts) * (budget / int((sizes * counts).sum())) + draw.random()).astype(np.int64)
    taken = np.minimum(np.diff(upto, prepend=0), counts)
    missing, few = budget - int((taken * sizes).sum()), EXCHANGED[0]
    while missing and few <= EXCHANGED[1]:
        ours, others = _some(taken, few, draw), _some(counts - taken, few, draw)
        wanted = int((ours * sizes).sum()) + missing
        chosen = subset_sum([*sizes.tolist()] * 2, [*ours.tolist(), *others.tolist()], wanted)
        change = -ours
        for i, n in chosen.items():
            change[i % len(sizes)] += n
        left = missing - int((change * sizes).sum())
        if abs(left) < abs(missing):
            taken, missing = taken + change, left
        few *= 4
    return taken


def _some(counts: np.ndarray, most: int, draw: np.random.Generator) -> np.ndarray:
    """Up to ``most`` of the documents that ``counts`` has of each size, at random."""
    total = int(counts.sum())
    places = draw.choice(total, most, replace=False) if total > most else np.arange(total)
    return np.bincount(np.searchsorted(np.cumsum(counts), places, "right"), minlength=len(counts))


def subset_sum(sizes: list[int], counts: list[int], budget: int) -> dict[int, int]:
    """How many of each size to take for the largest sum up to ``budget``, given how many there are."""
    within, reached, steps = (1 << (max(0, budget) + 1)) - 1, 1, []
    for i, (size, count) in enumerate(zip(sizes, counts)):
        count, part = min(count, budget // size), 1
        while count > 0 and not reached >> budget & 1:
            part = min(part, count)
            steps.append((i, part, reached))  # bit s is set if the sum s can be reached
            reached |= (reached << part * size) & within
            count, part = count - part, part * 2
    best, taken = reached.bit_length() - 1, {}
    for i, part, before in reversed(steps):
        if not before >> best & 1:
            best -= part * sizes[i]
            taken[i] = taken.get(i, 0) + part
    return taken
