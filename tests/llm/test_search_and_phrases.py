"""Passage search, phrase mining and ranked search, against plain versions of the same rules."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import benchmark_overlap, phrases, ranked_search
from tidewater.llm.benchmark_overlap import find_test_passages, without_test_passages
from tidewater.llm.phrases import mine_phrases
from tidewater.llm.ranked_search import search_documents
from tidewater.llm.workspace import Workspace

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, id string, key int, n int, score int"  # the last four clash with inner names
ITEMS = "item_id long, text string, id string, term int"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_texts():
    """Made-up texts: random words with shared passages, and missing, blank, repetitive and very long ones."""
    draw = np.random.default_rng(4)
    words = np.array([a + b for a in "bdfgkl" for b in ("a", "ño", "I7", "u", "yy")])
    some = lambda n: " ".join(draw.choice(words, n, p=np.arange(30, 0, -1) / 465))
    passage = some(25)
    texts = [some(80) + draw.choice([". ", "\n", " "]) + some(60) for _ in range(60)]
    texts += [some(30) + " " + passage + "; " + some(5), passage.upper(), passage, None, "", " \t\n", "one two", "do " * 500, some(30_000), "\x00;\x7f"]
    return texts, passage


@pytest.fixture(scope="module")
def tables(spark):
    texts, passage = made_texts()
    rows = [(i, t, ("en", "fr", None)[i % 3], "x", 1, 2, 3) for i, t in enumerate(texts + texts[:3])]
    items = [passage, passage[:60], "One, two!", "do " * 30, texts[3][:200], None, "", "...", "absent words"]
    rows_of_items = [(100 + i, t, "y", 5) for i, t in enumerate(items)]
    return spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame([*rows_of_items, rows_of_items[0], (None, texts[5][:90], "y", 5)], ITEMS)


def plain_passages(docs, items, window=10):
    windows = defaultdict(set)
    for item, text in items:
        words = TERM.findall(lowered(text))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows[tuple(words[i : i + window])].add(item)
    found = {}
    for doc, text in docs:
        words, hit, names, longest = TERM.findall(lowered(text)), set(), set(), 0
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= {*range(i, i + n)}
                    names |= windows[tuple(words[i : i + n])]
        found[doc] = len(words), len(hit), sorted(str(x) for x in names if x is not None)
    return found


@pytest.mark.parametrize("small", [False, True])
def test_passages_equal_a_search_for_every_window(spark, tables, monkeypatch, small):
    if small:  # several blocks of items, and texts that span several suffix arrays (in this process only)
        monkeypatch.setattr(benchmark_overlap, "BLOCK", 100)
    docs, items = tables
    rows = find_test_passages(docs, items, Workspace(spark, "test")).collect()
    got = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in rows}
    assert len(rows) == docs.count() and got == plain_passages([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    by_id = {r.doc_id: r for r in rows}
    assert by_id[62].longest == 25 and [tuple(s) for s in by_id[60].spans][0][0] <= 30 and by_id[63].longest == 0
    kept = without_test_passages(docs, items, Workspace(spark, "test"))
    assert {r.doc_id for r in kept.collect()} == {i for i, x in got.items() if not x[1]} and kept.columns == docs.columns


def test_shards_cut_long_texts_without_losing_matches(tables, monkeypatch):
    """One text is searched in suffix arrays of 700 words each, as a very long one would be."""
    import pyarrow as pa

    docs, items = tables
    block, texts = [(str(r.item_id), r.text or "") for r in items.collect()], [r.text for r in docs.orderBy("doc_id").collect()]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    n = len(texts)
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(n)), pa.array(texts), pa.array([0] * n), pa.array([[]] * n, kind), pa.array([[]] * n, pa.list_(pa.string())), pa.array([0] * n)],
        ["id", "text", "n_words", "spans", "items", "longest"],
    )

    def run():
        shared = type("Shared", (), {"value": block})
        return [row for out in benchmark_overlap._search(shared, 10, True)(iter([batch])) for row in out.to_pylist()]

    whole = run()
    monkeypatch.setattr(benchmark_overlap, "SHARD", 700)
    assert run() == whole


def plain_phrases(rows, least, most):
    found, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    often = {k: a for k, a in found.items() if a >= least and len(k[1]) > 1}
    within = {(lang, p[i : i + k]) for (lang, p), b in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * b >= 80 * found[lang, p[i : i + k]]}
    out = defaultdict(list)
    for (lang, p), a in often.items():
        if (lang, p) not in within:
            score, k = min((2_000_000 * a // (found[lang, p[:k]] + found[lang, p[k:]]), k) for k in range(1, len(p)))
            out[lang].append((-score, -a, " ".join(p).encode(), found[lang, p[:k]], found[lang, p[k:]]))
    return {(lang, i, p.decode(), -a, x, y, total[lang], -s) for lang, own in out.items() for i, (s, a, p, x, y) in enumerate(sorted(own)[:most], 1)}


def test_phrases_equal_a_count_of_all(spark, tables, odd_dir):
    docs, _ = tables
    for df, least in ((docs, 6), (docs, 30), (spark.read.parquet(f"{odd_dir}/documents.parquet"), 5)):
        got = {tuple(r) for r in mine_phrases(df, Workspace(spark, "test"), least=least, most=40).collect()}
        assert got and got == plain_phrases([(r.text, r.lang) for r in df.collect()], least, 40)


def test_a_phrase_is_counted_if_another_had_set_the_bit_of_its_part():
    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array(["one two three"]), pa.array([0])], ["lang", "text", "row"])
    words = next(phrases._chunks(iter([batch])))[0]
    _, single = phrases._longer(words, words, 1)
    _, pairs = phrases._longer(single, words, 2)
    _, whole = phrases._longer(pairs, words, 3)

    def shared(keys):
        table, at = np.zeros(phrases.BITS // 8, np.uint8), np.array(keys) >> np.uint64(2) & np.uint64(phrases.BITS - 1)
        np.bitwise_or.at(table, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        return type("Shared", (), {"value": phrases._packed(table)})

    count = phrases._count(shared([*single[:3], *pairs[:2]]), shared([*single[1:3], *pairs[:2]]), False)
    found = {row["key"]: row["n"] for out in count(iter([batch])) for row in out.to_pylist()}
    assert found == {int(pairs[0].view(np.int64)): 1, int(whole[0].view(np.int64)): 1}


def plain_ranking(docs, items):
    held = [(i, Counter(TERM.findall(lowered(t)))) for i, t in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    n_docs, length, holders = len(held), sum(n for *_, n in held), Counter(t for _, c, _ in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holders.items()}
    out = set()
    for item, text in {*items}:
        scores = []
        for doc, c, n in held:
            m = 25 + 75 * n * n_docs // length
            scores.append((-sum(k * weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, k in Counter(TERM.findall(lowered(text))).items() if t in c), doc))
        out |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(x for x in scores if x[0])[:10], 1)}
    return out


def test_ranking_equals_scores_of_all_documents(spark, tables, monkeypatch):
    docs, items = tables
    want = plain_ranking([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert {tuple(r) for r in search_documents(docs, items, Workspace(spark, "test")).collect()} == want
    monkeypatch.setattr(ranked_search, "BLOCK", 200)
    assert {tuple(r) for r in search_documents(docs, items, Workspace(spark, "test")).collect()} == want


def test_bounds_hold_and_leave_out_subtrees(monkeypatch):
    draw = np.random.default_rng(1)
    topics = draw.integers(0, 8, 500)
    rows = [np.unique(np.append(draw.choice(60, 12) + 60 * t, draw.choice(20, 4) + 480)) for t in topics]
    starts = np.append(0, np.cumsum([len(r) for r in rows]))
    vectors = ranked_search._Vectors(starts, np.concatenate(rows), draw.integers(1, 10**6, starts[-1]), 500)
    weights = draw.integers(1, 9000, 500)
    tree = ranked_search._BallTree(vectors, np.sqrt(weights))
    terms = np.arange(10)
    bounds = tree.bounds(terms, np.sqrt(weights[terms]))
    dense = np.where(np.isin(np.arange(500), terms), weights, 0)
    scores, left_out = vectors.dot(dense), 0
    for node, leaf in enumerate(tree.leaves):
        if leaf:
            assert scores[leaf[0]].max() <= bounds[node]
            left_out += bounds[node] < np.sort(scores)[-10]
    assert left_out > 5


def test_empty_tables(spark, tables):
    docs, items = tables
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    work = lambda: Workspace(spark, "test")
    assert find_test_passages(no_docs, items, work()).count() == 0
    assert {r.longest for r in find_test_passages(docs, no_items, work()).collect()} == {0}
    assert mine_phrases(no_docs, work()).count() == 0
    assert search_documents(no_docs, items, work()).count() == search_documents(docs, no_items, work()).count() == 0
