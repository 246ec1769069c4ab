"""Connected components of a link table, by joining links within tasks and jumping to parents.

Each round deals the links by their larger end. A task links all ids that it holds to the
smallest one they reach there, and a join then moves every id on to the parent of its parent.
Only stars around the smallest ids are left in the end. Tasks also reduce the links before the
first shuffle, so an id with very many links sends few of them on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.workspace import Workspace

_CHUNK = 4_000_000  # links joined at once
_LINKS = "a long, b long"


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``id`` and ``root``, the smallest id reachable, for each id in ``links`` (``a``, ``b`` BIGINT).

    Links may repeat, stand in either direction and join an id to itself; a null end is no link.
    An id whose only link is to itself has no row.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    moved, mark, step = pairs.mapInArrow(_stars, _LINKS), None, 0
    while True:
        edges = work.save(moved.repartition("a").sortWithinPartitions("a").mapInArrow(_stars, _LINKS), f"{name}-{step}")
        work.remove(f"{name}-{step - 1}")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == mark or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        mark, step = now, step + 1
        parents = edges.groupBy("a").agg(F.min("b").alias("up")).withColumnRenamed("a", "b")
        moved = edges.join(parents, "b", "left").select("a", F.coalesce("up", "b").alias("b"))


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the ids of each chunk to the smallest id that they reach in it.

    The last id of a chunk goes on to the next, so that all links of an id meet if they are sorted.
    """
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
            size += batch.num_rows
        if size >= _CHUNK:
            stars = _joined(np.concatenate(held, 1))
            last = stars[0] == held[-1][0, -1]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in stars[:, ~last]], ["a", "b"])
            held, size = [stars[:, last]], 1
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in _joined(np.concatenate(held, 1))], ["a", "b"])


def _joined(pairs: np.ndarray) -> np.ndarray:
    """Each id of ``pairs`` (two rows of ids) but the smallest of its component, above that one."""
    ids, place = np.unique(pairs, return_inverse=True)
    a, b = place.reshape(2, -1)
    root = np.arange(len(ids))
    while (root[a] != root[b]).any():
        one, other = root[a], root[b]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root = root[root]
    below = root != np.arange(len(ids))
    return np.stack([ids[below], ids[root[below]]])
