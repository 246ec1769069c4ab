"""Phrases whose words keep company, counted with lengths interleaved over cyclic scans.

The texts lie in SHARDS shards that are scanned in turn, again and again. The first cycle counts
words; a longer phrase is counted from the moment when both phrases that it has but for its last or
its first word have reached the threshold, and for one full cycle from then on. So pairs are counted
while the words still are, and no length waits for a cycle of its own.

Which phrases have reached the threshold is told to the tasks as a table of bits of fixed size. Two
phrases may share a bit. That only counts a phrase early: each shard counts a phrase on the first
visit at which the bits of all shorter phrases in it are set, and bits are never cleared, so every
count stays exact.
Words and phrases are compared by 62-bit hashes that include the language.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shingles import coded_words, plain_codes
from tidewater.llm.top_rows import first_rows
from tidewater.llm.workspace import Workspace

SHARDS = 3
LONGEST = 4
LEAST = 30  # occurrences of a phrase
ABSORBED = 80  # percent of a phrase's occurrences within a longer one that make it redundant
MOST = 2000  # phrases of a language
BITS = 1 << 26
BROADCAST_PHRASES = 2_000_000
CHUNK = 2_000_000  # words counted at once
_BREAK = "\n"  # stands between pieces
_PARTS = "array<struct<cut:int,l:long,r:long>>"


def mine_phrases(docs: DataFrame, work: Workspace, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, most: int = MOST) -> DataFrame:
    """The best phrases of two to LONGEST words of each language.

    Texts are parted at ``.,;:!?`` and line ends, words at spaces and tabs; A-Z count as a-z. ``a`` counts a
    phrase, ``l`` and ``r`` its two parts at the cut that scores least, ``n`` all words of the language, and
    ``score`` is 2,000,000 * a / (l + r), rounded down. Phrases found fewer than ``least`` times are left
    out, and so are those that lie within a longer phrase ABSORBED percent of the time or more. ``rank`` goes by
    score, then ``a``, then the phrase. Null languages count as ``und``; null and blank texts have no words, and
    a language without phrases has no row.
    """
    pieces = F.regexp_replace(F.regexp_replace(F.col(text_col).cast("string"), "[.,;:!?\\x0A-\\x0D]+", f" {_BREAK} "), "\t", " ")
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    numbered = docs.select(lang.alias("lang"), pieces.alias("text"), F.monotonically_increasing_id().alias("row")).where("text is not null")
    shards = work.save(numbered.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(SHARDS)).cast("int")), "shards", "shard")
    counts = _count_phrases(shards, work, least).withColumnRenamed("n", "a")
    held = counts.where("key & 3 > 0")
    few = held.count() <= BROADCAST_PHRASES
    held = held.groupBy("row").agg(F.collect_list("key").alias("keys"))
    schema = f"key long, lang string, phrase string, cuts {_PARTS}, inside array<long>"
    named = shards.join(F.broadcast(held) if few else held, "row").select("lang", "text", "keys").mapInArrow(_describe, schema)
    phrases = work.save(named.join(counts, "key").drop("row"), "phrases")

    parts = phrases.select("key", "a", F.explode("cuts").alias("c")).select("key", "a", "c.*")
    parts = parts.join(counts.select(F.col("key").alias("l"), F.col("a").alias("nl")), "l").join(counts.select(F.col("key").alias("r"), F.col("a").alias("nr")), "r")
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) div (CAST(nl AS DECIMAL(20, 0)) + nr)")
    cuts = parts.groupBy("key").agg(F.min(F.struct(score.alias("score"), "cut", "nl", "nr")).alias("c"))
    longer = phrases.select(F.explode("inside").alias("key"), F.col("a").alias("b")).groupBy("key").agg(F.max("b").alias("b"))
    kept = phrases.join(longer, "key", "left").where(f"b is null or 100 * b < {ABSORBED} * a").join(cuts, "key")
    ranked = first_rows(kept.select("lang", "phrase", "a", F.col("c.nl").alias("l"), F.col("c.nr").alias("r"), "c.score"), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    words = shards.select("lang", "text").mapInArrow(_count_words, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(F.broadcast(words), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _count_phrases(shards: DataFrame, work: Workspace, least: int) -> DataFrame:
    """``key``, ``n`` and a ``row`` that holds it for all phrases, words included, that occur ``least`` times or more."""
    share, counts, step = shards.sparkSession.sparkContext.broadcast, None, 0
    tables = [share(_packed(np.zeros(BITS // 8, np.uint8))) for _ in range(SHARDS + 1)]  # the latest last
    while step < SHARDS * LONGEST:
        new = shards.where(F.col("shard") == step % SHARDS).select("lang", "text", "row").mapInArrow(_count(tables[-1], tables[0], step < SHARDS), "key long, n long, row long")
        step += 1
        counts = (new if counts is None else counts.union(new)).groupBy("key").agg(F.sum("n").alias("n"), F.min("row").alias("row"))
        if step % SHARDS == 0:  # phrases of up to so many words have been counted in all shards
            counts = counts.where((F.col("n") >= least) | (F.col("key").bitwiseAND(F.lit(3)) >= step // SHARDS))
        counts = work.save(counts, f"counts-{step}")
        work.remove(f"counts-{step - 1}")
        tables[0].destroy()
        parts = counts.where((F.col("n") >= least) & (F.col("key").bitwiseAND(F.lit(3)) < LONGEST - 1))
        tables = [*tables[1:], share(_packed(_bit_table(parts)))]
        if step > SHARDS and all(t.value == tables[-1].value for t in tables):  # nothing new for a full cycle
            break
    for table in tables:
        table.destroy()
    return counts.where(F.col("n") >= least)


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """BITS bits, of which those of the given keys are set."""
    at = F.shiftrightunsigned("key", 2).bitwiseAND(F.lit(BITS - 1))
    parts = phrases.groupBy(F.shiftright(at, 15).alias("part")).agg(F.bitmap_construct_agg(at.bitwiseAND(F.lit(32767))).alias("bits"))
    table = np.zeros((BITS >> 15, 4096), np.uint8)
    for row in parts.collect():
        table[row.part] = np.frombuffer(row.bits, np.uint8)
    return table.reshape(-1)


def _packed(table: np.ndarray) -> bytes:
    return zlib.compress(table.tobytes(), 1)


def _unpacked(table: Broadcast) -> np.ndarray:
    return np.frombuffer(zlib.decompress(table.value), np.uint8)


def _set_bits(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(2) & np.uint64(8 * len(table) - 1)
    return table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0


_CODES = plain_codes(b" ")
_BREAK_CODE = next(coded_words(pa.array([_BREAK]), _CODES))[0][0]


def _chunks(batches: Iterator[pa.RecordBatch], most: int = CHUNK) -> Iterator[tuple[np.ndarray, np.ndarray, list[pa.RecordBatch]]]:
    """Word keys of about ``most`` words, with a 0 after each piece and text, the number of entries of each text, and the rows."""
    seeds: dict[str, int] = {}
    words, sizes, rows, size = [], [], [], 0
    for batch in batches:
        seed = np.array([seeds.setdefault(x, int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little")) for x in batch.column(0).to_pylist()], np.uint64)
        at = 0
        for own, counts in coded_words(batch.column(1), _CODES):
            keys = np.where(own == _BREAK_CODE, np.uint64(0), own ^ np.repeat(seed[at : at + len(counts)], counts))
            words.append(np.insert(keys, np.cumsum(counts), np.uint64(0)))
            sizes.append(counts + 1)
            at, size = at + len(counts), size + len(own)
        rows.append(batch)
        if size >= most:
            yield np.concatenate(words), np.concatenate(sizes), rows
            words, sizes, rows, size = [], [], [], 0
    if words:
        yield np.concatenate(words), np.concatenate(sizes), rows


def _longer(keys: np.ndarray, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``length`` words begin, and their keys; ``keys`` holds those of phrases one word shorter at each word."""
    wide = np.zeros(len(words), np.uint64)
    end = max(0, len(words) - length + 1)
    with np.errstate(over="ignore"):
        wide[:end] = keys[:end] * np.uint64(0xC2B2AE3D27D4EB4F) + words[length - 1 :]
        wide = (wide ^ wide >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    wide = (wide ^ wide >> np.uint64(32)) & ~np.uint64(3) | np.uint64(length - 1)
    whole = (keys > 0) & (np.append(words[length - 1 :], np.zeros(len(words) - end, np.uint64)) > 0)
    return whole, np.where(whole, wide, np.uint64(0))


def _count(now: Broadcast, before: Broadcast, first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the phrases of which all parts' bits are set ``now`` and weren't ``before``; words on the ``first`` visit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest, earlier = _unpacked(now), _unpacked(before)
        for words, sizes, texts in _chunks(batches):
            rows = np.repeat(np.concatenate([x.column(2).to_numpy() for x in texts]), sizes)
            whole, keys = _longer(words, words, 1)
            if first:
                yield _totals(keys[whole], rows[whole])
            active = keys > 0
            known = active & (not first)  # nothing was set before the first visits
            for length in range(2, LONGEST + 1):
                active &= _set_bits(latest, keys)
                known &= _set_bits(earlier, keys)
                active[:-1] &= active[1:]
                known[:-1] &= known[1:]
                whole, keys = _longer(keys, words, length)
                new = np.flatnonzero(whole & active & ~known)
                yield _totals(keys[new], rows[new])

    return run


def _totals(keys: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    columns = keys[first].view(np.int64), np.diff(np.append(first, len(keys))), rows[order[first]]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "n", "row"])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each phrase in ``keys``, and the keys of its parts."""
    for words, sizes, rows in _chunks(batches, CHUNK // 2):
        keys = [_longer(words, words, 1)[1]]
        for length in range(2, LONGEST + 1):
            keys.append(_longer(keys[-1], words, length)[1])
        starts, texts = np.cumsum(sizes) - sizes, pa.Table.from_batches(rows)
        wanted = np.concatenate([x.column(2).flatten().to_numpy() for x in rows]).view(np.uint64)
        held, split = -1, []
        out: list[tuple] = []
        for length in range(2, LONGEST + 1):
            at = np.flatnonzero(np.isin(keys[length - 1], wanted[wanted & np.uint64(3) == length - 1]))
            for i in np.sort(at[np.unique(keys[length - 1][at], return_index=True)[1]]).tolist():
                text = int(np.searchsorted(starts, i, "right")) - 1
                if text != held:
                    held, split = text, [x for x in texts["text"][text].as_py().split(" ") if x]
                begin = i - int(starts[text])
                phrase = " ".join(split[begin : begin + length])
                part = lambda a, b: int(keys[b - a - 1][i + a].view(np.int64))
                cuts = [{"cut": c, "l": part(0, c), "r": part(c, length)} for c in range(1, length)]
                inside = {part(a, a + n) for n in range(2, length) for a in range(length - n + 1)}
                out.append((part(0, length), texts["lang"][text].as_py(), phrase.translate(_LOWER), cuts, [*inside]))
        columns = [[*x] for x in zip(*out)] or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, _DESCRIBED)], ["key", "lang", "phrase", "cuts", "inside"])


_LOWER = {i: i + 32 for i in range(65, 91)}
_DESCRIBED = pa.int64(), pa.string(), pa.string(), pa.list_(pa.struct([("cut", pa.int32()), ("l", pa.int64()), ("r", pa.int64())])), pa.list_(pa.int64())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, int] = {}
    for batch in batches:
        langs, at = batch.column(0).to_pylist(), 0
        for words, counts in coded_words(batch.column(1), _CODES):
            each = np.add.reduceat(np.append(words != _BREAK_CODE, False).astype(np.int64), np.cumsum(counts) - counts) * (counts > 0)
            for lang, n in zip(langs[at : at + len(counts)], each.tolist()):
                totals[lang] = totals.get(lang, 0) + n
            at += len(counts)
    yield pa.RecordBatch.from_arrays([pa.array([*totals], pa.string()), pa.array([*totals.values()], pa.int64())], ["lang", "n"])
