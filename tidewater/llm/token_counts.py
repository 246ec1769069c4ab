"""Tokens by section: each document is encoded once, and its tokens are joined to sections by place.

A token belongs to the section that holds its first character, so tokens that cross a border
count once, and the sections of a document add up to its tokens.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

# How the vocabulary's texts were split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LINE_FEED = 10


def count_section_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", spans_col: str | None = None, ranks_path: str | None = None
) -> DataFrame:
    """``id_col``, section, its first character and end, and n_tokens, for each section of each row.

    ``spans_col`` names an array of (start, end) character spans in order, without overlaps; by
    default each line is a section, with its line feed. Tokens outside all spans count under a
    null section. Null and empty texts have one row with no tokens. ``ranks_path`` is a file of
    token ranks, by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(ranks_path)
    spans = F.transform(spans_col, lambda x: F.array(x["start"], x["end"])) if spans_col else F.lit(None)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), spans.cast("array<array<long>>").alias("spans"))
    return rows.mapInArrow(partial(_counted, ranks=ranks, id_col=id_col), f"`{id_col}` long, section int, start long, end long, n_tokens long")


def read_ranks(path: str | None = None) -> bytes:
    """The file of token ranks at ``path``, by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(1)
def load_encoding(ranks: bytes) -> tuple[Encoding, np.ndarray]:
    """The encoding with these ranks, and the bytes of each token."""
    merges = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(merges.values()) + 1, np.int64)
    sizes[list(merges.values())] = [len(token) for token in merges]
    return Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}), sizes


def section_counts(text: str, spans: list[list[int]] | None, encoding: Encoding, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Starts, ends and tokens of the sections, and the tokens outside them."""
    tokens = encoding.encode_to_numpy(text)
    data = np.frombuffer(text.encode(), np.uint8)
    begins = data & 0xC0 != 0x80  # bytes that begin a character
    lengths = sizes[tokens]
    at = np.cumsum(lengths) - lengths
    chars = np.cumsum(begins)[at] - 1 if len(at) else at
    if spans is None:
        feeds = np.cumsum(begins)[np.flatnonzero(data == LINE_FEED)]
        total = int(begins.sum())
        edges = np.unique(np.concatenate([[0], feeds, [total]]))
        starts, ends = (edges[:-1], edges[1:]) if total else (edges, edges)
    else:
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    section = np.searchsorted(starts, chars, "right") - 1
    inside = (section >= 0) & (chars < np.append(ends, 0)[section])
    return starts, ends, np.bincount(section[inside], minlength=len(starts)), int((~inside).sum())


def _counted(batches: Iterator[pa.RecordBatch], ranks: bytes, id_col: str) -> Iterator[pa.RecordBatch]:
    encoding, sizes = load_encoding(ranks)
    names = [id_col, "section", "start", "end", "n_tokens"]

    def table(found: list[tuple]) -> pa.RecordBatch:
        columns = [np.concatenate(x) for x in zip(*found)]
        section = pa.array(columns[1].astype(np.int32), mask=columns[1] < 0)
        return pa.RecordBatch.from_arrays([pa.array(columns[0]), section, *map(pa.array, columns[2:])], names)

    for batch in batches:
        found, held = [], 0
        for id_, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
            starts, ends, counts, outside = section_counts(text or "", spans, encoding, sizes)
            n = len(starts)
            found.append((np.full(n, id_), np.arange(n), starts, ends, counts))
            if outside:
                found.append(tuple(np.array([x]) for x in (id_, -1, 0, len(text), outside)))
            held += n
            if held > 100_000:
                yield table(found)
                found, held = [], 0
        if found:
            yield table(found)
