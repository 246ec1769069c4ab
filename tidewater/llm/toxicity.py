"""Toxicity scores from a chain of linear classifiers.

The categories are predicted in turn. Each model sees the words of a document and the
probabilities of the categories before it. For training, those come from models that haven't seen
the document, so that later models learn from scores as good as the ones they will meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shingles import LETTERS, shingle_sets

FEATURES = 1 << 18  # words are hashed to so many features
MOST_LABELLED = 20_000
FOLDS = 3


class Model(NamedTuple):
    """Weights of the words, then of the earlier categories, and the score of an empty text."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float


class Rows(NamedTuple):
    """The words of documents: document number and feature of each distinct word."""

    doc: np.ndarray
    word: np.ndarray
    n: int

    def some(self, keep: np.ndarray) -> Rows:
        own = keep[self.doc]
        return Rows((np.cumsum(keep) - 1)[self.doc[own]], self.word[own], int(keep.sum()))


def read_words(texts: pa.Array) -> Rows:
    """The distinct words of each text, as runs of letters; null has none."""
    found = [np.unique(x & np.uint64(FEATURES - 1)).astype(np.int64) for x in shingle_sets(texts, 1, LETTERS)]
    return Rows(np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate([np.zeros(0, np.int64), *found]), len(found))


def predict(rows: Rows, earlier: np.ndarray, model: Model) -> np.ndarray:
    score = np.bincount(rows.doc, model.words[rows.word], rows.n) + earlier @ model.earlier + model.bias
    return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


def fit(rows: Rows, earlier: np.ndarray, label: np.ndarray, steps: int = 150, rate: float = 0.1, sparsity: float = 1e-4) -> Model:
    """Logistic regression with few non-zero weights, by adaptive steps over all rows.

    With one class only, its label is the probability of any text.
    """
    share = label.mean() if len(label) else 0.0
    k = earlier.shape[1]
    weights = np.zeros(FEATURES + k + 1)
    if share in (0.0, 1.0):
        return Model(weights[:FEATURES], weights[FEATURES:-1], 50.0 if share else -50.0)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        error = (predict(rows, earlier, Model(weights[:FEATURES], weights[FEATURES:-1], weights[-1])) - label) / rows.n
        slope = np.concatenate([np.bincount(rows.word, error[rows.doc], FEATURES), earlier.T @ error, [error.sum()]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        pace = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        weights -= pace * mean / (1 - 0.9**step)
        weights[:FEATURES] = np.sign(weights[:FEATURES]) * np.maximum(0, np.abs(weights[:FEATURES]) - pace[:FEATURES] * sparsity)
    return Model(weights[:FEATURES], weights[FEATURES:-1], float(weights[-1]))


def fit_chain(rows: Rows, labels: np.ndarray, fold: np.ndarray) -> list[Model]:
    """A model for each column of ``labels``; ``fold`` numbers the part that each document is in."""
    earlier, models = np.zeros((rows.n, 0)), []
    for category in labels.T:
        models.append(fit(rows, earlier, category))
        unseen = np.zeros(rows.n)
        for part in np.unique(fold) if len(models) < labels.shape[1] else ():
            out = fold == part
            unseen[out] = predict(rows.some(out), earlier[out], fit(rows.some(~out), earlier[~out], category[~out]))
        earlier = np.column_stack([earlier, unseen])
    return models


def toxic_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", categories: tuple[str, ...] = ("low_quality", "toxic")
) -> DataFrame:
    """``id_col``, whether the last category holds, and the probability of each, for each row.

    ``labels`` has ``id_col`` and the 0/1 columns ``categories``; about MOST_LABELLED of its rows
    or fewer, picked by the hash of their id, train the models. A null label counts as 0. Null
    texts are scored as empty ones; repeated rows are scored alike.
    """
    share = min(1.0, MOST_LABELLED / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64(id_col, F.lit("train")), F.lit(10**6)) < int(share * 10**6))
    picked = picked.select(F.col(id_col).cast("long").alias("id"), *(F.coalesce(F.col(c), F.lit(0)).cast("double").alias(f"y{i}") for i, c in enumerate(categories)))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = rows.join(F.broadcast(picked), "id").mapInArrow(_training_rows, f"id long, words binary, {', '.join(f'y{i} double' for i in range(len(categories)))}")
    sample = known.orderBy("id", "words").toArrow()
    words = [np.frombuffer(x, np.uint32).astype(np.int64) for x in sample["words"].to_pylist()]
    found = Rows(np.repeat(np.arange(len(words)), [len(x) for x in words]), np.concatenate([np.zeros(0, np.int64), *words]), len(words))
    truth = np.column_stack([sample[f"y{i}"].to_numpy() for i in range(len(categories))])
    models = fit_chain(found, truth, np.arange(len(words)) % FOLDS)
    columns = [id_col, categories[-1], *(f"{c}_probability" for c in reversed(categories))]
    kinds = ["long", "boolean", *["double"] * len(categories)]
    return rows.mapInArrow(partial(_scored, models=models, columns=columns), ", ".join(f"`{c}` {k}" for c, k in zip(columns, kinds)))


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = read_words(batch.column("text"))
        words = np.split(rows.word.astype(np.uint32), np.searchsorted(rows.doc, np.arange(1, rows.n)))[: rows.n]
        names = [c for c in batch.schema.names if c[0] == "y"]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([x.tobytes() for x in words], pa.binary()), *map(batch.column, names)], ["id", "words", *names])


def _scored(batches: Iterator[pa.RecordBatch], models: list[Model], columns: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = read_words(batch.column("text"))
        scores = np.zeros((rows.n, 0))
        for model in models:
            scores = np.column_stack([scores, predict(rows, scores, model)])
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores[:, -1] >= 0.5), *map(pa.array, scores.T[::-1].copy())], columns)
