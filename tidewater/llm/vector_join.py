"""Exact near-duplicate join of embeddings with pivots and the triangle inequality.

Unit vectors with a cosine of c lie ``sqrt(2 - 2c)`` apart. A sample of the vectors serves as
pivots; each vector lives in the cell of its nearest pivot and visits those cells whose border is
within that distance, so all partners of a vector meet it at home and cells join independently.
A cell is joined in blocks of bounded size. Equal vectors are joined once and counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.workspace import Workspace

MOST_PIVOTS = 10_000
PLACED = "label string, size int, cell int, home boolean, id long, copies long, vector array<double>"


def similar_vectors(
    vectors: DataFrame,
    work: Workspace,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.98,
    cell_size: int = 4000,
) -> DataFrame:
    """``id_col``, n_links, component_id and kept for each row of ``vectors``.

    Vectors link when their labels are equal and their cosine is ``cosine`` or more. A vector that
    is null, empty, zero or has null or non-finite components, or whose label is null, links with
    nothing; nor do vectors of different lengths. Repeated rows link with each other.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    ).withColumn("key", F.struct(F.xxhash64("label", "vector").alias("x"), F.xxhash64(F.lit(1), "vector", "label").alias("y")))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    distinct = work.save(
        rows.where(usable).groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")),
        "distinct",
    )
    found = work.save(_joined(distinct, cosine, cell_size), "found")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), work, "components")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = distinct.select("key", "id", "copies").join(links, "id", "left").join(roots, "id", "left")
    classes = classes.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    ids = rows.select("id", F.when(usable, F.col("key")).alias("key"))
    out = ids.join(classes, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    return work.save(out.withColumn("kept", F.col(id_col) == F.col("component_id")), "result")


def _joined(distinct: DataFrame, cosine: float, cell_size: int) -> DataFrame:
    """``id``, ``links`` to other distinct vectors with their copies, and a linked ``root``."""
    total = max(1, distinct.count())
    share = min(1 / cell_size, MOST_PIVOTS / 2 / total) if total > cell_size else 0
    sample = distinct.where(F.pmod(F.xxhash64(F.lit("pivot"), "id"), F.lit(10**9)) < int(share * 10**9))
    pivots: dict[tuple[str, int], list[np.ndarray]] = {}
    for row in sample.select("label", "vector").collect():  # fewer than MOST_PIVOTS
        pivots.setdefault((row.label, len(row.vector)), []).append(_unit(np.array([row.vector]))[0])
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    placed = distinct.select("id", "copies", "label", "vector").mapInArrow(
        partial(_placed, pivots={k: np.stack(v) for k, v in pivots.items()}, reach=reach), PLACED
    )
    cell = ["label", "size", "cell"]
    blocks = placed.groupBy(cell).agg(
        F.ceil(F.count_if("home") / cell_size).cast("int").alias("homes"), F.ceil(F.count("*") / (4 * cell_size)).cast("int").alias("visits")
    )
    rows = placed.join(blocks.where("homes > 0"), cell)
    own = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "id"), F.greatest(F.col(n), F.lit(1))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    hosts = rows.where("home").withColumns({"h": own("homes", "h")}).withColumn("v", every("visits"))
    guests = rows.withColumns({"home": F.lit(False), "v": own("visits", "v")}).withColumn("h", every("homes"))
    both = hosts.unionByName(guests).drop("homes", "visits")

    def linked(block: pa.Table) -> pa.Table:
        return _block_links(block, cosine)

    return both.groupBy(*cell, "h", "v").applyInArrow(linked, "id long, links long, root long")


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _placed(batches: Iterator[pa.RecordBatch], pivots: dict[tuple[str, int], np.ndarray], reach: float) -> Iterator[pa.RecordBatch]:
    """A row for each vector in its home cell and in each cell that it visits."""
    names = [x.split()[0] for x in PLACED.split(", ")]
    for batch in batches:
        labels = np.array(batch.column("label").to_pylist(), object)
        sizes = np.array([len(x) for x in batch.column("vector")])
        for label, size in sorted(set(zip(labels.tolist(), sizes.tolist()))):
            part = batch.filter(pa.array((labels == label) & (sizes == size)))
            vectors = _unit(_matrix(part.column("vector"), size))
            near = pivots.get((label, size), np.zeros((1, size)))
            for at in range(0, len(vectors), 1000):
                x = vectors[at : at + 1000]
                cosines = x @ near.T
                home = cosines.argmax(1)
                apart = np.sqrt(np.maximum(0, ((near**2).sum(1)[home][:, None] + (near**2).sum(1) - 2 * near[home] @ near.T)))
                row, cell = np.nonzero(cosines.max(1, keepdims=True) - cosines <= reach * apart + 1e-9)
                columns = [pa.array([label] * len(row), pa.string()), pa.array(np.full(len(row), size, np.int32)), pa.array(cell.astype(np.int32))]
                columns += [pa.array(home[row] == cell), part.column("id").take(pa.array(row + at)), part.column("copies").take(pa.array(row + at))]
                columns.append(pa.ListArray.from_arrays(np.arange(len(row) + 1, dtype=np.int32) * size, x[row].ravel()))
                yield pa.RecordBatch.from_arrays(columns, names)


def _block_links(rows: pa.Table, cosine: float) -> pa.Table:
    """The links from a block of a cell's own vectors to a block of those that reach the cell.

    Every vector that has a link gets the smallest id of its links' component within the blocks.
    """
    size = rows["size"][0].as_py()
    home = rows["home"].to_numpy(zero_copy_only=False)
    ids, copies, vectors = rows["id"].to_numpy(), rows["copies"].to_numpy(), _matrix(rows["vector"], size)
    names, place = np.unique(ids, return_inverse=True)
    root, linked = np.arange(len(names)), np.zeros(len(names), bool)
    links = np.zeros(len(names), np.int64)
    guests, hosts = np.flatnonzero(~home), np.flatnonzero(home)
    for at in range(0, len(hosts), 256):
        strip = hosts[at : at + 256]
        near = (vectors[strip] @ vectors[guests].T >= cosine) & (ids[strip][:, None] != ids[guests])
        links[place[strip]] += near @ copies[guests]
        for host in np.flatnonzero(near.any(1)):
            own = np.append(place[guests[near[host]]], place[strip[host]])
            linked[own] = True
            roots = np.unique(root[own])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
    return pa.table({"id": names[linked], "links": links[linked], "root": names[root[linked]]})
