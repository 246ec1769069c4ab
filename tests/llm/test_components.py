"""Components of link tables, against a plain search."""

from __future__ import annotations

import random

import pytest

from tidewater.llm import components
from tidewater.llm.components import connected_components
from tidewater.llm.workspace import Workspace


def searched(links):
    """The smallest id that each linked id reaches."""
    near = {}
    for a, b in links:
        if None not in (a, b) and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    root = {}
    for start in sorted(near):
        todo = [start] if start not in root else []
        while todo:
            at = todo.pop()
            if at not in root:
                root[at] = start
                todo += near[at]
    return {k: v for k, v in root.items() if k != v}


def made_up_links():
    draw = random.Random(4)
    path = [(i, i + 1) for i in range(1000, 1300)]
    tree = [(2000 + i, 2000 + draw.randrange(i)) for i in range(1, 400)]
    star = [(9999, i) for i in range(3000, 3400)]  # the largest id is in the middle
    odd = [(7, 7), (None, 8), (8, None), (-5, 7), (7, -5), (-5, 7)]
    links = path + tree + star + odd + [(draw.randrange(5000, 6000), draw.randrange(5000, 6000)) for _ in range(600)]
    return draw.sample(links, len(links))


def test_every_id_finds_the_smallest_one(spark):
    links = made_up_links()
    got = connected_components(spark.createDataFrame(links, "a long, b long").repartition(7), Workspace(spark, "test"), "c").collect()
    assert {r.id: r.root for r in got} == searched(links) and len(got) == len(searched(links))
    assert connected_components(spark.createDataFrame([], "a long, b long"), Workspace(spark, "test"), "c").count() == 0


@pytest.mark.parametrize("chunk", [1, 3, 50])
def test_chunks_keep_all_links_of_an_id_together(monkeypatch, chunk):
    import pyarrow as pa

    monkeypatch.setattr(components, "_CHUNK", chunk)
    links = sorted((max(x), min(x)) for x in made_up_links() if None not in x and x[0] != x[1])
    batches = [pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*links[i : i + 20])], ["a", "b"]) for i in range(0, len(links), 20)]
    out = [(r["a"], r["b"]) for batch in components._stars(iter(batches)) for r in batch.to_pylist()]
    assert searched(out) == searched(links)
