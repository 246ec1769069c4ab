"""Exact ranked search of documents by weighted terms, with ball trees over sparse vectors.

A document is a vector of saturated term frequencies, an item one of term weights, and the score is
their inner product. Each task builds ball trees over its documents and visits, for each item, the
subtrees with the highest bound first. The inner product with any document of a ball is at most that with
the centroid plus the item's norm times the radius. Texts share few terms, which makes balls wide, so
each ball also knows how far it reaches beyond its centroid in each single term, and the smaller of the two
limits counts. Where the bound falls short of the item's tenth best score so far, the subtree is left
out. Bounds are floating-point numbers, rounded up; the scores themselves are whole numbers.

Terms are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. They are compared by
64-bit hashes.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shingles import LETTERS_DIGITS, coded_words
from tidewater.llm.top_rows import first_rows
from tidewater.llm.workspace import Workspace

MOST = 10
BLOCK = 1 << 18  # bytes of items that are searched for in one pass
TREE = 2048  # documents in a ball tree
LEAF = 16
SATURATION, LENGTH_SHARE = 8, 75  # how soon repeats stop counting, and the percentage by which long texts count less
_UP = 1 + 1e-9


def search_documents(
    docs: DataFrame, items: DataFrame, work: Workspace, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", most: int = MOST,
) -> DataFrame:
    """The ``most`` best documents of each item: the item's id, ``rank`` from 1, the document's id (BIGINT) and ``score``.

    Only scores above 0 count, and equal ones go by ascending id. Documents without an id are left
    out; rows with a repeated id each count as a document. Texts that are null or hold no term match
    nothing. Equal items are searched for once; different texts with the same id are ranked each by itself.

    The items pass through the driver in blocks of about BLOCK bytes, each searched in all documents.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    kind, found = items.schema[item_col].dataType, None
    for n, block in enumerate(_blocks(items.select(F.col(item_col).cast("string"), F.col(item_text_col).cast("string")).distinct())):
        terms = _Terms(block)
        terms.weigh(docs.select("text").mapInArrow(_count(docs.sparkSession.sparkContext.broadcast(terms.vocabulary)), "term int, n long"))
        rows = docs.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(terms), most), "item string, number int, doc long, score long")
        best = work.save(first_rows(rows, ["number"], [F.desc("score"), F.asc("doc")], most), f"block-{n}")
        found = best if found is None else found.union(best)
    return found.select(F.col("item").cast(kind).alias(item_col), "rank", F.col("doc").alias(id_col), "score")


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """The items in parts of about BLOCK bytes; one empty part if there are none."""
    held, size = [], 0
    for row in items.toLocalIterator():
        if size > BLOCK:
            yield held
            held, size = [], 0
        held.append((row[0], row[1] or ""))
        size += len(held[-1][1].encode())
    yield held


class _Terms:
    """The terms of a block of items, and their weights once the documents are counted."""

    def __init__(self, block: list[tuple[str | None, str]]):
        runs = [*coded_words(pa.array([text for _, text in block], pa.string()), LETTERS_DIGITS)]
        counts = np.concatenate([n for _, n in runs] or [np.zeros(0, np.int64)])
        self.vocabulary, terms = np.unique(np.concatenate([w for w, _ in runs] or [np.zeros(0, np.uint64)]), return_inverse=True)
        self.names = [name for name, _ in block]
        self.items = [np.unique(own, return_counts=True) for own in np.split(terms, np.cumsum(counts)[:-1])] if len(counts) else []

    def weigh(self, counted: DataFrame) -> None:
        """Take the numbers of documents from ``term``, ``n``: -1 counts documents, -2 all their terms."""
        holders = {r.term: r.n for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}
        self.docs, self.length = holders.get(-1, 0), holders.get(-2, 0)
        self.weights = np.array([math.floor(1000 * math.log((2 * self.docs + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(self.vocabulary))], np.int64)


def _frequencies(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For runs of texts: the number of terms in each, then text, term and frequency of those in the vocabulary."""
    for words, counts in coded_words(texts, LETTERS_DIGITS):
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[at] == words)
        text = np.searchsorted(np.cumsum(counts), known, "right")
        pairs, often = np.unique(text * len(vocabulary) + at[known], return_counts=True)
        yield counts, pairs // len(vocabulary), pairs % len(vocabulary), often


def _count(vocabulary: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = vocabulary.value
        holders, docs, length = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches if len(terms) else ():
            for counts, _, term, _ in _frequencies(batch.column(0), terms):
                holders += np.bincount(term, minlength=len(terms))
                docs += int((counts > 0).sum())
                length += int(counts.sum())
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, [-1, -2]), pa.int32()), pa.array(np.append(holders[held], [docs, length]))], ["term", "n"])

    return run


class _Vectors:
    """Sparse vectors in rows: ``values[i]`` in column ``columns[i]``, where row r begins at ``starts[r]``."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int):
        self.starts, self.columns, self.values, self.width = starts, columns, values, width

    def take(self, rows: np.ndarray) -> _Vectors:
        sizes = self.starts[rows + 1] - self.starts[rows]
        starts = np.append(0, np.cumsum(sizes))
        at = np.repeat(self.starts[rows] - starts[:-1], sizes) + np.arange(starts[-1])
        return _Vectors(starts, self.columns[at], self.values[at], self.width)

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """The inner product of each row with ``dense``; each row has at least one value."""
        return np.add.reduceat(self.values * dense[self.columns], self.starts[:-1])


class _BallTree:
    """Balls of documents in terms scaled by the roots of their weights, so that common ones hardly widen them."""

    def __init__(self, vectors: _Vectors, scale: np.ndarray):
        self.children, self.leaves, self.radius, self.centers, self.most = [], [], [], [], []
        scaled = _Vectors(vectors.starts, vectors.columns, vectors.values * scale[vectors.columns], vectors.width)
        self._add(vectors, scaled, np.arange(len(vectors.starts) - 1))
        self.centers, self.radius = np.array(self.centers), np.array(self.radius)
        self.reach = np.array(self.most) - self.centers

    def bounds(self, terms: np.ndarray, point: np.ndarray) -> list[float]:
        """For each ball, no less than the inner product of any document in it with ``point`` in ``terms``."""
        beyond = np.minimum(math.sqrt(point @ point) * self.radius, self.reach[:, terms] @ point)
        return ((self.centers[:, terms] @ point + beyond) * _UP + 1).tolist()

    def _add(self, vectors: _Vectors, scaled: _Vectors, rows: np.ndarray) -> int:
        node, own = len(self.children), scaled.take(rows)
        norms = np.add.reduceat(own.values**2, own.starts[:-1])
        center = np.bincount(own.columns, own.values, own.width) / len(rows)

        def distances(point: np.ndarray) -> np.ndarray:
            square = point @ point
            return np.sqrt(np.maximum(norms - 2 * own.dot(point) + square, 0) + 1e-12 * (norms + square))  # rounded up

        away = distances(center)
        self.children.append(())
        self.leaves.append(None)
        self.centers.append(center)
        self.radius.append(away.max() * _UP)
        self.most.append(np.zeros(own.width))
        if len(rows) <= LEAF:
            self.leaves[node] = rows, vectors.take(rows)
            np.maximum.at(self.most[node], own.columns, own.values)
            return node
        ends = []
        for _ in range(2):
            far = slice(*own.starts[[k := int(away.argmax()), k + 1]])
            point = np.zeros(own.width)
            point[own.columns[far]] = own.values[far]
            ends.append(away := distances(point))
        order = np.argsort(ends[0] - ends[1], kind="stable")
        half = int((ends[0] < ends[1]).sum())
        half = half if LEAF // 2 < half < len(rows) - LEAF // 2 else len(rows) // 2
        self.children[node] = one, other = self._add(vectors, scaled, rows[order[:half]]), self._add(vectors, scaled, rows[order[half:]])
        self.most[node] = np.maximum(self.most[one], self.most[other])
        return node


def _search(shared: Broadcast, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in terms.items]  # heaps of (score, -id)
        weights, dense = np.sqrt(terms.weights.astype(float)), np.zeros(len(terms.vocabulary), np.int64)
        held, size = [], 0

        def search() -> None:
            ids, sizes, columns, values = (np.concatenate(x) for x in zip(*held))
            if not len(ids):
                return
            vectors = _Vectors(np.append(0, np.cumsum(sizes)), columns, values, len(dense))
            tree = _BallTree(vectors, weights)
            for (own, often), heap in zip(terms.items, best):
                if not len(own):
                    continue
                dense[own] = terms.weights[own] * often
                bounds = tree.bounds(own, weights[own] * often)
                queue = [(-bounds[0], 0)]
                while queue:
                    bound, node = heapq.heappop(queue)
                    if len(heap) == most and -bound < heap[0][0]:
                        break
                    for child in tree.children[node]:
                        heapq.heappush(queue, (-bounds[child], child))
                    if tree.leaves[node]:
                        rows, leaf = tree.leaves[node]
                        scores = leaf.dot(dense)
                        good = np.flatnonzero(scores >= max(1, heap[0][0] if len(heap) == most else 1))
                        for found in zip(scores[good].tolist(), (-ids[rows[good]]).tolist()):
                            if len(heap) < most:
                                heapq.heappush(heap, found)
                            else:
                                heapq.heappushpop(heap, found)
                dense[own] = 0

        for batch in batches if len(terms.vocabulary) else ():
            ids, at = batch.column(0).to_numpy(), 0
            for counts, text, term, often in _frequencies(batch.column(1), terms.vocabulary):
                less = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * terms.docs // max(1, terms.length) for n in counts.tolist()], np.int64)
                sizes = np.bincount(text, minlength=len(counts))
                some = np.flatnonzero(sizes)
                held.append((ids[at : at + len(counts)][some], sizes[some], term, 10**9 * often // (1000 * often + SATURATION * less[text])))
                at, size = at + len(counts), size + len(some)
                if size >= TREE:
                    search()
                    held, size = [], 0
        if held:
            search()
        rows = [(terms.names[i], i, -doc, score) for i, heap in enumerate(best) for score, doc in heap]
        columns = [[*x] for x in zip(*rows)] or [[]] * 4
        kinds = pa.string(), pa.int32(), pa.int64(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], ["item", "number", "doc", "score"])

    return run
