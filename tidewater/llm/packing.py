"""Variable-capacity best-fit packing of documents into training sequences.

Several sequence lengths are permitted, in tokens. Pieces go, longest first, into the open sequence that they
fill best. If none has room, a sequence is opened: for each permitted length, the pieces that are left show how
far they would fill it, and the length that costs least for each token filled is taken. In the end
each sequence shrinks to the shortest permitted length that holds its contents. Every Arrow batch
is packed by itself, so memory stays bounded and no row is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiktoken import Encoding

from tidewater.llm.token_counts import load_encoding, read_ranks

LENGTHS = {512: 512.0, 1024: 1024.0, 2048: 2048.0}  # tokens in a sequence: its cost
SPACE = " \t\n\v\f\r"


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lengths: Mapping[int, float] = LENGTHS, ranks_path: str | None = None
) -> DataFrame:
    """One row for each piece of a document, with the sequence and position it is packed at.

    Documents longer than the longest sequence are cut at word ends, or between characters where
    no word ends; the pieces of a document make up its whole text. A document without words keeps
    one row, with no sequence. Repeated rows are packed as documents of their own. ``capacity`` is
    the length of the sequence, and ``n_tokens`` what the piece takes up in it when encoded by
    itself. ``ranks_path`` is a file of token ranks, by default that of ``read_ranks``.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"sequence_id long, capacity int, position int, `{id_col}` long, piece int, n_tokens int, text string"
    return rows.mapInArrow(partial(_packed, lengths=dict(lengths), id_col=id_col, ranks=read_ranks(ranks_path)), schema)


def cut(text: str, most: int, encoding: Encoding, sizes: np.ndarray) -> list[tuple[str, int]]:
    """The text in pieces of up to ``most`` tokens, and their numbers of tokens."""
    tokens = encoding.encode_to_numpy(text)
    if len(tokens) <= most:
        return [(text, len(tokens))]
    data = text.encode()
    ends = np.append(0, np.cumsum(sizes[tokens]))  # where the first n tokens end
    after = np.frombuffer(data + b" ", np.uint8)
    space = np.isin(after, list(SPACE.encode()))
    word_ends = space[ends] & ~space[ends - 1]
    word_ends[[0, -1]] = True
    words = np.flatnonzero(word_ends)
    characters = np.flatnonzero(after[ends] & 0xC0 != 0x80)
    pieces, at = [], 0
    while at < len(tokens):
        limit = at + most
        while True:
            end = len(tokens)
            if limit < end:
                end = next(int(x) for x in (_last(words, limit), _last(characters, limit)) if x > at)
            piece = data[ends[at] : ends[end]].decode()
            # A cut inside a word can change how the text beside it is split into tokens.
            n = end - at if word_ends[at] and word_ends[end] else len(encoding.encode_to_numpy(piece))
            if n <= most:
                break
            limit = min(limit, end) - (n - most)
        pieces.append((piece, n))
        at = end
    return pieces


def _last(places: np.ndarray, limit: int) -> int:
    """The last of the rising ``places`` up to ``limit``; 0 if there is none."""
    return places[i - 1] if (i := np.searchsorted(places, limit, "right")) else 0


def unfilled(room: int, left: Mapping[int, int], ahead: int) -> int:
    """The tokens of ``room`` that stay free if the pieces that are ``left`` fill it, longest first."""
    most = room
    while most > 0 and (size := (ahead & (2 << most) - 1).bit_length() - 1) > 0:
        room -= size * min(left[size], room // size)
        most = min(room, size - 1)
    return room


def best_fit(sizes: list[int], lengths: Mapping[int, float]) -> list[tuple[int, list[int]]]:
    """The length and the items of each sequence, for items of ``sizes`` from 1 to the longest."""
    longest = max(lengths)
    left = Counter(sizes)
    ahead = sum(1 << size for size in left)  # bit s is set if a piece of s tokens is left
    contents: list[list[int]] = []
    used: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(longest + 1)]
    rooms = 0  # bit r is set if a sequence has room for just r tokens
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        left[size] -= 1
        if not left[size]:
            ahead ^= 1 << size
        fits = rooms >> size
        if fits:
            room = (fits & -fits).bit_length() - 1 + size
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in lengths if c >= size), key=lambda c: (lengths[c] / (c - unfilled(c - size, left, ahead)), -c))
            bin_ = len(contents)
            contents.append([])
            used.append(0)
        contents[bin_].append(item)
        used[bin_] += size
        by_room[room - size].append(bin_)
        rooms |= 1 << (room - size)
    return [(min(c for c in lengths if c >= n), items) for n, items in zip(used, contents)]


def _packed(batches: Iterator[pa.RecordBatch], lengths: dict[int, float], id_col: str, ranks: bytes) -> Iterator[pa.RecordBatch]:
    names = ["sequence_id", "capacity", "position", id_col, "piece", "n_tokens", "text"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.string()]
    encoding, sizes = load_encoding(ranks)
    task = TaskContext.get()
    next_id = (task.partitionId() if task else 0) << 40
    for batch in batches:
        pieces, rows = [], []
        for id_, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if text and text.strip(SPACE):
                pieces += [(id_, i, size, part) for i, (part, size) in enumerate(cut(text, max(lengths), encoding, sizes))]
            else:
                rows.append((None, None, None, id_, 0, len(encoding.encode_to_numpy(text or "")), text))
        for length, items in best_fit([p[2] for p in pieces], lengths):
            rows += [(next_id, length, at, *pieces[item]) for at, item in enumerate(items)]
            next_id += 1
        for at in range(0, len(rows), 2000):
            columns = zip(*rows[at : at + 2000])
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names)
