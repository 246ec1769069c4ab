"""Passages of test items in documents, found by binary search in suffix arrays.

Words are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. Each task
sorts the suffixes of its documents, shard by shard, and looks up every suffix of the test items.
Only words that test items hold have a code, and only suffixes that begin with one are sorted:
no other suffix can match. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shingles import LETTERS_DIGITS, coded_words
from tidewater.llm.workspace import Workspace

WINDOW = 10  # words that must agree; shorter items must agree as a whole
SHARD = 2_000_000  # words in a suffix array
BLOCK = 32 << 20  # bytes of test items that are looked up in one pass
_FOUND = "n_words long, spans array<struct<start:long,end:long>>, items array<string>, longest long"


def find_test_passages(
    docs: DataFrame, items: DataFrame, work: Workspace, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
) -> DataFrame:
    """What each document shares with the test items; a row for each row of ``docs``.

    ``spans`` are the stretches of words that lie in windows shared with an item, ``items`` the ids
    of those items as sorted strings, and ``longest`` the words of the longest verbatim match (0 if
    no window is shared). Null and blank texts have no words and match nothing. Rows with a
    repeated id are judged each by itself. An item without an id marks words but isn't listed.

    The items pass through the driver in blocks of about BLOCK bytes, each searched against all documents.
    """
    nothing = "CAST(0 AS BIGINT) AS n_words", "CAST(array() AS array<struct<start:bigint,end:bigint>>) AS spans", "CAST(array() AS array<string>) AS items", "CAST(0 AS BIGINT) AS longest"
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).selectExpr("*", *nothing)
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, text string, {_FOUND}"
    blocks, n = _blocks(items.select(F.col(item_col).cast("string"), F.col(item_text_col).cast("string"))), 0
    block = next(blocks)
    while block is not None:
        after, n = next(blocks, None), n + 1
        found = found.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(block), window, after is None), schema)
        found = found if after is None else work.save(found, f"block-{n}")
        block = after
    return found.select(F.col("id").alias(id_col), "n_words", "spans", "items", "longest")


def without_test_passages(docs: DataFrame, items: DataFrame, work: Workspace, id_col: str = "doc_id", **columns: str) -> DataFrame:
    """The documents that share no window with a test item; those with a null id are kept."""
    found = work.save(find_test_passages(docs, items, work, id_col, **columns), "found")
    return docs.join(found.where("longest > 0").select(id_col).distinct(), id_col, "left_anti").select(docs.columns)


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


def _sorted_suffixes(codes: np.ndarray, depth: int) -> np.ndarray:
    """The places with a code, in the order of the ``depth`` codes from there on; ``codes`` ends with as many zeros.

    The first sort compares as many codes as fit in 63 bits; each later one doubles the number,
    among places that still tie.
    """
    at = np.flatnonzero(codes)
    bits = max(1, int(codes.max(initial=0)).bit_length())
    done = min(63 // bits, depth)
    key = np.zeros(len(at), np.uint64)
    for i in range(done):
        key = key << np.uint64(bits) | codes[at + i].astype(np.uint64)
    order = np.argsort(key)
    at, key = at[order], key[order]
    rank = np.zeros(len(codes) + depth, np.int64)
    tied, base = np.arange(len(at)), np.zeros(len(at), np.int64)
    while len(tied):
        first = np.append(True, key[1:] != key[:-1])
        first[1:] |= base[1:] != base[:-1]
        base = tied[np.maximum.accumulate(np.where(first, np.arange(len(tied)), 0))]
        rank[at[tied]] = base + 1
        if done >= depth:
            break
        alone = first & np.append(first[1:], True)
        tied, base = tied[~alone], base[~alone]
        key = rank[at[tied] + done]
        order = np.argsort(base << 32 | key)
        at[tied], key = at[tied[order]], key[order]
        done *= 2
    return at


def _bound(codes: np.ndarray, places: np.ndarray, step: int, want: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each range of ``places``, the first whose code after ``step`` words is ``want`` or more."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        less = codes[places[middle] + step] < want[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
    return low


class _Tests:
    """All suffixes of a block of items, in order, and the windows that they begin with."""

    def __init__(self, block: list[tuple[str | None, str]], window: int):
        runs = [*coded_words(pa.array([text for _, text in block], pa.string()), LETTERS_DIGITS)]
        counts = np.concatenate([n for _, n in runs] or [np.zeros(0, np.int64)])
        words = np.concatenate([w for w, _ in runs] or [np.zeros(0, np.uint64)])
        self.vocabulary = np.unique(words)
        self.depth = max(int(counts.max(initial=0)), 1)
        item = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(words)) + item  # a zero follows each item
        self.codes = np.zeros(len(words) + len(counts) + self.depth, np.int64)
        self.codes[place] = np.searchsorted(self.vocabulary, words) + 1
        self.places = _sorted_suffixes(self.codes, self.depth)
        order = np.searchsorted(place, self.places)
        self.item = item[order]
        self.left = (np.cumsum(counts)[item] - np.arange(len(words)))[order]  # words to the end of the item
        whole = (self.left == counts[self.item]) & (self.left < window)
        self.window = np.where(self.left >= window, window, np.where(whole, self.left, 0))
        self.names = [name for name, _ in block]

    def encode(self, words: np.ndarray) -> np.ndarray:
        """The code of each word; 0 for words that no item holds."""
        if not len(self.vocabulary):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 1, 0)

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Matches in a shard: place and number of a window, then place and length of the longest match there.

        Each suffix narrows its range in the suffix array word by word. The last range shows where
        the suffix belongs, so that the best match of a place is one of the two suffixes beside it.
        """
        suffixes = _sorted_suffixes(codes, self.depth)
        low, high = np.zeros(len(self.places), np.int64), np.full(len(self.places), len(suffixes))
        begin, end = low.copy(), low.copy()
        live = np.arange(len(self.places))
        for step in range(self.depth):
            live = live[(self.left[live] > step) & (low[live] < high[live])]
            if not len(live):
                break
            want = self.codes[self.places[live] + step]
            low[live] = _bound(codes, suffixes, step, want, low[live], high[live])
            high[live] = _bound(codes, suffixes, step, want + 1, low[live], high[live])
            full = live[self.window[live] == step + 1]
            begin[full], end[full] = low[full], high[full]
        hit = np.flatnonzero(begin < end)
        _, one, same = np.unique(begin[hit] * (self.depth + 1) + self.window[hit], return_index=True, return_inverse=True)
        number = np.empty(len(self.places), np.int64)  # suffixes with the same window share a number
        number[hit] = hit[one][same]
        one = hit[one]
        sizes = end[one] - begin[one]
        rows = np.repeat(begin[one] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        at, longest = np.unique(rows), 0
        after = np.searchsorted(low, at, "right")
        for beside in (after - 1, after):
            longest = np.maximum(longest, self._shared(codes, suffixes[at], np.clip(beside, 0, len(low) - 1)))
        return suffixes[rows], np.repeat(one, sizes), suffixes[at], longest, hit, number[hit]

    def _shared(self, codes: np.ndarray, places: np.ndarray, suffix: np.ndarray) -> np.ndarray:
        """The number of words that each place has in common with a suffix."""
        out, live = np.zeros(len(places), np.int64), np.arange(len(places))
        for step in range(self.depth):
            own = self.codes[self.places[suffix[live]] + step]
            live = live[(own > 0) & (codes[places[live] + step] == own)]
            if not len(live):
                break
            out[live] = step + 1
        return out


def _search(block: Broadcast, window: int, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests, held, words, counts, size = _Tests(block.value, window), [], [], [], 0
        for batch in batches:
            for own, n in coded_words(batch.column(1), LETTERS_DIGITS):
                words.append(tests.encode(own))
                counts.append(n)
                size += len(own)
            held.append(batch)
            if size >= SHARD:
                yield _matched(pa.Table.from_batches(held), np.concatenate(words), np.concatenate(counts), tests, last)
                held, words, counts, size = [], [], [], 0
        if sum(b.num_rows for b in held):
            yield _matched(pa.Table.from_batches(held), np.concatenate(words), np.concatenate(counts), tests, last)

    return run


def _matched(rows: pa.Table, words: np.ndarray, counts: np.ndarray, tests: _Tests, last: bool) -> pa.RecordBatch:
    """``rows`` with the matches of their texts added to those of earlier blocks; the last one drops the texts."""
    starts = np.cumsum(counts + 1) - counts - 1  # a zero follows each text
    codes = np.zeros(len(words) + len(counts) + tests.depth, np.int64)
    codes[np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)] = words
    cover = np.zeros(len(codes) + 1, np.int64)
    best = np.array(rows["longest"].to_numpy())
    pairs = []
    for at in range(0, len(words) + len(counts), SHARD):
        places, number, ends, longest, hit, same = tests.look_up(np.append(codes[at : at + SHARD + tests.depth], np.zeros(tests.depth, np.int64)))
        own = places < SHARD  # later ones belong to the next shard
        places, number = places[own] + at, number[own]
        cover += np.bincount(places, minlength=len(cover)) - np.bincount(places + tests.window[number], minlength=len(cover))
        text = np.searchsorted(starts, places, "right") - 1
        np.maximum.at(best, np.searchsorted(starts, ends[ends < SHARD] + at, "right") - 1, longest[ends < SHARD])
        seen = np.unique(np.stack([text, number]), axis=1)
        by_window = np.argsort(same, kind="stable")
        low, high = (np.searchsorted(same[by_window], seen[1], side) for side in ("left", "right"))
        rest = np.repeat(high - np.cumsum(high - low), high - low) + np.arange((high - low).sum())
        pairs.append(np.unique(np.stack([np.repeat(seen[0], high - low), tests.item[hit[by_window[rest]]]]), axis=1))
    covered = np.append(np.cumsum(cover) > 0, False)
    names = [{*x} for x in rows["items"].to_pylist()]
    for text, item in np.concatenate(pairs, 1).T.tolist() if pairs else ():
        if tests.names[item] is not None:
            names[text].add(tests.names[item])
    spans = rows["spans"].to_pylist()
    for text in [i for i, x in enumerate(spans) if x]:
        for x in spans[text]:
            covered[starts[text] + x["start"] : starts[text] + x["end"]] = True
    edges = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0))
    spans = [[] for _ in spans]
    for text, begin, end in zip((np.searchsorted(starts, edges[::2], "right") - 1).tolist(), edges[::2].tolist(), edges[1::2].tolist()):
        spans[text].append({"start": begin - int(starts[text]), "end": end - int(starts[text])})
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    texts = pa.nulls(len(rows), pa.string()) if last else rows["text"].combine_chunks()
    columns = [rows["id"].combine_chunks(), texts, pa.array(counts, pa.int64()), pa.array(spans, kind)]
    columns += [pa.array([sorted(x) for x in names], pa.list_(pa.string())), pa.array(best, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["id", "text", "n_words", "spans", "items", "longest"])
