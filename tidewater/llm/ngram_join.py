"""Exact Jaccard join of documents on word shingles, with index lists that skip by set relations.

Two documents link when their shingle sets overlap by ``percent`` of their union or more. Equal
sets count once; most are merged before the index is shuffled. Sets with such an overlap share
SHARED tokens among the first few of each set under any fixed order of shingles, so only those enter
the index, and pairs found in fewer lists are dropped before their sets are read. Otherwise each set
would soon be compared, since in a large collection it has some common phrase that another has too.
The order puts the most widespread shingles last, so that passages which many documents share make
few long lists.

A list is sorted by set size. A set skips the rest of its list from the first set that is too
large, and the sets whose place in the order leaves too little overlap. Each list first compares
its members with a few pivots only, those with the smallest keys, so that lists of the same sets agree.
Members that a pivot links already lie in one component, so the next pass derives their answer
from the pivot's: it compares more pivots, across components only. Lists with no more sets than pivots
are then done. In longer ones, the sets outside the largest component are compared with all others, by
blocks that hold whole sets, so that only links leave a task. That finds every component without listing
the pairs within groups of copies or near copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.shingles import shingle_sets
from tidewater.llm.workspace import Workspace

WIDESPREAD = 500_000  # at most so many shingles are ranked by their frequency
LEAST_WIDESPREAD = 8  # documents that hold a ranked shingle
SHARED = 3  # index lists in which two similar sets meet, or as many as the shingles that they must share
PIVOTS = 8, 64  # sets of a list that others are compared with, at first and then across components
BROADCAST_IDS = 2_000_000
BLOCK = 1_000_000  # shingles of a long list that are compared with as many others at once
_CHUNK = 1_000_000  # pairs gathered at once
_COUNTED = 1_000_000  # shingles counted at once
_TEXTS = 500  # texts read at once

KEYS = "id long, set_key long, n_shingles long"
SETS = "id long, set_key long, n_shingles long, shingles binary, sketch binary"
ENTRIES = "token long, n long, set_key long, id long, place long"
PAIRS = "a long, b long"
MEETINGS = "a long, b long, met long, least long"
SLOTS = "part long, slots binary, counts binary"


def similar_documents(
    docs: DataFrame, work: Workspace, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75
) -> DataFrame:
    """``id_col``, n_shingles and component_id, the smallest id reachable by links, for each row of ``docs``.

    Null, empty and blank texts have an empty set, link with nothing and are their own component.
    Texts with fewer than ``words`` words have one shingle. Repeated rows stay, in one component.
    ``docs`` is read several times, since its shingles would take more room than its texts.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    read = partial(_read_sets, size=words)
    keys = work.save(texts.mapInArrow(lambda rows: (x.select(["id", "set_key", "n_shingles"]) for x in read(rows)), KEYS), "keys")
    last = _widespread(texts, read, keys, work)
    entries = texts.mapInArrow(lambda rows: _index_entries(read(rows), percent, last), ENTRIES)
    lists = work.save(_by_token(entries).mapInArrow(_shared_lists, ENTRIES), "lists")

    def sets(ids: DataFrame) -> DataFrame:
        return texts.join(ids, "id").mapInArrow(lambda rows: _sketched(read(rows)), SETS)

    marked, links = lists.withColumn("root", F.col("id")), None
    for name, pivots in (("pivots", PIVOTS[0]), ("more-pivots", PIVOTS[1])):
        pairs = _by_token(marked).mapInArrow(partial(_list_pairs, percent=percent, pivots=pivots), MEETINGS)
        pairs = pairs.groupBy("a", "b").agg(F.sum("met").alias("met"), F.min("least").alias("least")).where("met >= least")
        found = _linked(pairs.select("a", "b"), sets, percent, work, name)
        roots = connected_components(links.union(found) if links else found, work, f"{name}-components")
        links = roots.select(F.col("id").alias("a"), F.col("root").alias("b"))
        marked = lists.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    crowds = work.save(_crowds(marked, percent), "others-pairs")  # of a set and a list
    ids = crowds.select("id").distinct()
    if n_ids := ids.count():
        used = sets(F.broadcast(ids) if n_ids <= BROADCAST_IDS else ids).select("id", "set_key", "shingles")
        found = work.save(_crowd_links(crowds, used, percent), "others")
        roots = connected_components(links.union(found), work, "others-components")

    out = work.save(_labelled(keys, roots).withColumnRenamed("id", id_col), "result")
    work.remove("keys", "counts", "lists", "pivots", "more-pivots", "others-pairs", "others")
    return out


def _labelled(ids: DataFrame, roots: DataFrame) -> DataFrame:
    """Carry the roots of linked sets over to every document with an equal set."""
    own = roots.select(F.col("root").alias("id"), "root").distinct()
    of_sets = ids.join(roots.select("id", "root").union(own), "id").groupBy("set_key").agg(F.min("root").alias("root"))
    classes = ids.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first"))
    classes = classes.join(of_sets, "set_key", "left").withColumn("root", F.coalesce("root", "first"))
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = classes.join(smallest, "root").select("set_key", "component_id")
    return ids.join(classes, "set_key", "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _by_token(entries: DataFrame) -> DataFrame:
    return entries.repartition("token").sortWithinPartitions("token", "n", "set_key", "id")


# ---- reading sets


def _sketch(shingles: np.ndarray) -> bytes:
    """A bit for each of twice as many hash ranges, set if the range holds an odd number of shingles."""
    size = 1 << max(10, (2 * len(shingles)).bit_length())
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _least_apart(a: np.ndarray, b: np.ndarray) -> int:
    """Bits by which two sketches differ: their sets differ by that many shingles or more."""
    while len(a) != len(b):  # join the ranges of the finer sketch in pairs
        a, b = (a, b) if len(a) > len(b) else (b, a)
        a = a[: len(a) // 2] ^ a[len(a) // 2 :]
    return int(np.bitwise_count(a ^ b).sum())


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("sketch", pa.array([_sketch(x) for x in _arrays(batch)], pa.binary()))


def _read_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("id", pa.int64()), ("set_key", pa.int64()), ("n_shingles", pa.int64())]
        + [("shingles", pa.binary())]
    )
    for batch in (whole.slice(at, _TEXTS) for whole in batches for at in range(0, whole.num_rows, _TEXTS)):
        rows, held, at = [], 0, 0
        for got in shingle_sets(batch.column(1), size):
            rows.append(got)
            held += len(got)
            if held > _CHUNK // 4 or at + len(rows) == batch.num_rows:
                keys = [int.from_bytes(_digest(x), "little", signed=True) if len(x) else None for x in rows]
                columns = [batch.column(0).slice(at, len(rows)), keys, [len(x) for x in rows], [x.tobytes() for x in rows]]
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(columns, schema)], schema=schema)
                at, rows, held = at + len(rows), [], 0


def _digest(shingles: np.ndarray) -> bytes:
    return blake2b(shingles, digest_size=8).digest()


def _arrays(batch: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in batch.column("shingles").to_pylist()]


# ---- the order of shingles


def _widespread(
    texts: DataFrame, read: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], keys: DataFrame, work: Workspace
) -> tuple[np.ndarray, np.ndarray, int]:
    """The shingles that most documents hold, as slots, with their counts and the bits below a slot.

    A slot is the upper part of a shingle; there are at least twice as many slots as shingles, so
    few share one. Slots are ranked from the count on at which no more than WIDESPREAD remain.
    """
    total = keys.agg(F.sum("n_shingles")).first()[0] or 0
    bits = max(28, total.bit_length() + 1)
    parts = 1 << (total // _COUNTED).bit_length()
    slots = texts.mapInArrow(lambda rows: _slot_counts(read(rows), bits, parts), SLOTS)
    counts = work.save(slots.groupBy("part").applyInArrow(_frequent_slots, "slot long, n long"), "counts")
    level = F.floor(F.log(1.1, "n"))
    least, held = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):  # a few hundred levels
        held += row["count"]
        if held > WIDESPREAD:
            break
        least = row.level
    found = counts.where(level >= least if least is not None else F.lit(False)).toArrow()
    slot, n = found["slot"].to_numpy(), found["n"].to_numpy()
    order = np.argsort(slot)
    return slot[order].astype(np.uint64), n[order], 64 - bits


def _slot_counts(batches: Iterator[pa.RecordBatch], bits: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Slots found in a chunk of documents, by range, as gaps; their bytes are grouped to compress well."""
    held: list[np.ndarray] = []
    size = 0

    def counted() -> pa.RecordBatch:
        slots = np.concatenate(held)
        held.clear()
        slots >>= np.uint64(64 - bits)
        slots.sort()
        first = np.flatnonzero(np.append(True, slots[1:] != slots[:-1]))
        counts, slots = np.diff(np.append(first, len(slots))), slots[first]
        cuts = np.searchsorted(slots, np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << bits) // parts))
        rows = [(i, _packed(np.diff(x, prepend=np.uint64(0))), _packed(n)) for i, (x, n) in enumerate(zip(np.split(slots, cuts), np.split(counts, cuts))) if len(x)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["part", "slots", "counts"])

    for batch in batches:
        for got in _arrays(batch):
            held.append(got)
            size += len(got)
            if size >= _COUNTED:
                yield counted()
                held, size = [], 0
    if size:
        yield counted()


def _packed(numbers: np.ndarray) -> bytes:
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _frequent_slots(rows: pa.Table) -> pa.Table:
    slots = np.concatenate([np.cumsum(_unpacked(x)) for x in rows["slots"].to_pylist()])
    counts = np.concatenate([_unpacked(x) for x in rows["counts"].to_pylist()]).astype(np.int64)
    order = np.argsort(slots, kind="stable")
    slots, counts = slots[order], counts[order]
    first = np.flatnonzero(np.append(True, slots[1:] != slots[:-1]))
    sums = np.add.reduceat(counts, first)
    many = sums >= LEAST_WIDESPREAD
    return pa.table({"slot": slots[first][many].astype(np.int64), "n": sums[many]})


def _index_entries(
    batches: Iterator[pa.RecordBatch], percent: int, last: tuple[np.ndarray, np.ndarray, int]
) -> Iterator[pa.RecordBatch]:
    """The first shingles of each set in the common order: as many as a similar set can't avoid.

    Of equal sets within a task, the first stands for all of them in every list.
    """
    ranked, counts, below = last
    seen: set[int] = set()

    def rank(shingles: np.ndarray) -> np.ndarray:
        slots = shingles >> np.uint64(below)
        at = np.minimum(np.searchsorted(ranked, slots), len(ranked) - 1)
        return np.where(ranked[at] == slots, counts[at], 0)

    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            part = part.filter(pa.array([x is not None and not (x in seen or seen.add(x)) for x in part.column("set_key").to_pylist()]))
            if not part.num_rows:
                continue
            sizes = part.column("n_shingles").to_numpy()
            used = np.minimum(sizes, sizes - -(-percent * sizes // 100) + SHARED)
            firsts = []
            for got, n in zip(_arrays(part), used.tolist()):
                head = got[:n]
                if len(ranked) and n and rank(head).any():
                    head = got[np.lexsort((got, rank(got)))[:n]]
                firsts.append(head)
            rows = np.repeat(np.arange(part.num_rows), used)
            place = np.arange(len(rows)) - np.repeat(np.cumsum(used) - used, used)
            keys = part.column("set_key").to_numpy()
            columns = [np.concatenate(firsts).view(np.int64), sizes[rows], keys[rows], part.column("id").to_numpy()[rows], place]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["token", "n", "set_key", "id", "place"])


# ---- index lists


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of sorted entries, cut between lists only; of documents with equal sets, the first."""
    held: list[pa.RecordBatch] = []

    def columns() -> dict[str, np.ndarray]:
        table = pa.Table.from_batches(held)
        return {name: table[name].to_numpy() for name in table.column_names}

    def distinct(x: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        new = np.append(True, (x["token"][1:] != x["token"][:-1]) | (x["set_key"][1:] != x["set_key"][:-1]))
        return {name: column[new] for name, column in x.items()}

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if batch.column("token")[0] == batch.column("token")[-1] == held[0].column("token")[-1]:
            continue  # one long list so far
        x = columns()
        cut = int(np.flatnonzero(x["token"] != x["token"][-1])[-1]) + 1
        yield distinct({name: column[:cut] for name, column in x.items()})
        held = [pa.RecordBatch.from_arrays([pa.array(column[cut:]) for column in x.values()], list(x))]
    if held:
        yield distinct(columns())


def _shared_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the lists with one set."""
    for x in _whole_lists(batches):
        same = x["token"][1:] == x["token"][:-1]
        keep = np.append(False, same) | np.append(same, False)
        yield pa.RecordBatch.from_arrays([pa.array(column[keep]) for column in x.values()], list(x))


def _list_pairs(batches: Iterator[pa.RecordBatch], percent: int, pivots: int) -> Iterator[pa.RecordBatch]:
    """Pairs that may be similar, across components, with some pivots of each list.

    ``met`` counts the lists that hold both sets, ``least`` those in which they meet if they are similar.
    """
    for x in _whole_lists(batches):
        held: list[np.ndarray] = []
        for i, j in _pivot_pairs(x, pivots):
            i, j, least = _possible(x, i, j, percent)
            held.append(np.stack([np.minimum(x["id"][i], x["id"][j]), np.maximum(x["id"][i], x["id"][j]), np.ones_like(i), least], 1))
            if sum(map(len, held)) > _CHUNK:
                held = [_summed(held)]
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in _summed(held).T], ["a", "b", "met", "least"])


def _summed(pairs: list[np.ndarray]) -> np.ndarray:
    """One row for each pair, with the sum of ``met`` and the smallest ``least``."""
    both = np.concatenate(pairs)
    if not len(both):
        return both
    both = both[np.lexsort((both[:, 3], both[:, 1], both[:, 0]))]
    first = np.flatnonzero(np.append(True, (both[1:, :2] != both[:-1, :2]).any(1)))
    met = np.add.reduceat(both[:, 2], first)
    both = both[first]
    both[:, 2] = met
    return both


def _possible(x: dict[str, np.ndarray], i: np.ndarray, j: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep the pairs whose sizes and places in the order leave room for the overlap; the lists in which they must meet.

    Up to SHARED - 1 shingles of the overlap may come before this one.
    """
    a, b = x["n"][i], x["n"][j]
    need = -(-percent * (a + b) // (100 + percent))
    keep = np.minimum(a - x["place"][i], b - x["place"][j]) > need - SHARED
    return i[keep], j[keep], np.minimum(need, SHARED)[keep]


def _pivot_pairs(x: dict[str, np.ndarray], pivots: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    first = np.flatnonzero(np.append(True, x["token"][1:] != x["token"][:-1]))
    size = np.diff(np.append(first, len(x["token"])))
    keys, used, root = x["set_key"] * (2 * pivots + 1), np.iinfo(np.int64).max, x["root"]  # other pivots for another number
    for earlier in range(pivots):
        go_on = size > earlier + 1  # more than one set is left
        here = np.flatnonzero(np.repeat(go_on, size))
        if not len(here):
            break
        least = np.repeat(np.minimum.reduceat(keys, first), size)
        pivot = here[keys[here] == least[here]]
        keys[pivot] = used
        pivot = np.repeat(pivot, size[go_on])
        left = (keys[here] != used) & (root[here] != root[pivot])
        yield here[left], pivot[left]


# ---- long lists


def _crowds(marked: DataFrame, percent: int) -> DataFrame:
    """Entries of the lists with more sets than pivots in which different components are left.

    ``asks`` marks the sets outside the list's largest component; ``asking`` and ``held`` are the numbers of
    blocks for those and for all. Sets with fewer lists than they must share with a similar one are left out.
    """
    of_list, of_set = Window.partitionBy("token"), Window.partitionBy("id", "set_key")
    rows = marked.select("token", "id", "set_key", "n", "root", F.count("*").over(of_list).alias("sets"), F.mode("root").over(of_list).alias("largest"))
    rows = rows.withColumn("asks", F.col("root") != F.col("largest"))
    blocks = lambda n: F.ceil(F.sum(n).over(of_list) / BLOCK)
    rows = rows.withColumns({"asking": blocks(F.when(F.col("asks"), F.col("n")).otherwise(0)), "held": blocks(F.col("n"))}).where("asking > 0")
    rows = rows.withColumns({"lists": F.count("*").over(of_set), "shared": F.least(F.lit(SHARED), F.ceil(F.col("n") * percent / 100))})
    return rows.where((F.col("lists") >= F.col("shared")) & (F.col("sets") > PIVOTS[-1] + 1)).select("token", "id", "set_key", "root", "asks", "asking", "held")


def _crowd_links(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links across components, from each block of asking sets to each block of its list."""
    block, every = (lambda n: F.pmod(F.xxhash64("id"), F.col(n))), (lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)))
    asking = crowds.where("asks").select("token", "id", "set_key", "root", "asks", block("asking").alias("i"), every("held").alias("j"))
    held = crowds.select("token", "id", "set_key", "root", F.lit(False).alias("asks"), every("asking").alias("i"), block("held").alias("j"))
    dealt = asking.union(held).join(sets, ["id", "set_key"])
    return dealt.groupBy("token", "i", "j").applyInArrow(lambda rows: _block_links(rows, percent), PAIRS)


def _block_links(rows: pa.Table, percent: int) -> pa.Table:
    """For each asking set, a link to every other component that has a similar set."""
    ids, root, sets = rows["id"].to_numpy(), rows["root"].to_numpy().copy(), _arrays(rows)
    n = np.array([len(x) for x in sets])
    first = np.cumsum(n) - n
    tokens, place = np.unique(np.concatenate(sets), return_inverse=True)
    own, found = np.zeros(len(tokens), bool), []
    for x in np.flatnonzero(rows["asks"].to_numpy()):
        mine = place[first[x] : first[x] + n[x]]
        own[mine] = True
        shared = np.add.reduceat(own[place], first, dtype=np.int64)
        own[mine] = False
        near = np.flatnonzero((root != root[x]) & (100 * shared >= percent * (n + n[x] - shared)))
        joined, at = np.unique(root[near], return_index=True)
        found += [(ids[x], ids[y]) for y in near[at]]
        root[np.isin(root, joined)] = root[x]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


# ---- comparing sets


def _linked(pairs: DataFrame, sets: Callable[[DataFrame], DataFrame], percent: int, work: Workspace, name: str) -> DataFrame:
    """The ``pairs`` of ids whose sets are similar, compared in full after their sketches."""
    pairs = work.save(pairs, f"{name}-pairs")
    ids = work.save(pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "id"), f"{name}-ids")
    n_ids = ids.count()
    used = work.save(sets(F.broadcast(ids) if n_ids <= BROADCAST_IDS else ids), f"{name}-sets")
    if used.count() > n_ids:  # rows repeat an id
        used = work.save(used.dropDuplicates(["id"]), f"{name}-once")
    both = _sides(pairs, used.select("id", "n_shingles", "sketch"))
    close = both.mapInArrow(partial(_perhaps_similar, percent=percent), PAIRS)
    same = _sides(close, used.select("id", "shingles")).mapInArrow(partial(_similar, percent=percent), PAIRS)
    out = work.save(same, name)
    work.remove(f"{name}-pairs", f"{name}-ids", f"{name}-sets", f"{name}-once")
    return out


def _sides(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(rows.select(*(F.col(c).alias(side if c == "id" else f"{c}_{side}") for c in rows.columns)), side)
    return pairs


def _perhaps_similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total = batch.column("n_shingles_a").to_numpy() + batch.column("n_shingles_b").to_numpy()
        sketches = zip(batch.column("sketch_a"), batch.column("sketch_b"))
        apart = np.array([_least_apart(*(np.frombuffer(x.as_buffer(), np.uint8) for x in both)) for both in sketches], np.int64)
        keep = (100 + percent) * apart <= (100 - percent) * total
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep))


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([a, b]))
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= percent * (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

