"""The whole pipeline on a small corpus and on odd rows, stage by stage."""

from __future__ import annotations

from collections import defaultdict

import pytest

import corpus_pipeline
from tidewater.llm.secret_scan import REDACTED


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_stage_works_on_what_the_last_one_kept(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    columns, kept = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left <= kept, name
        kept = left
    texts = defaultdict(list)
    for r in docs.collect():
        texts[r.doc_id].append(r.text or "")
    pieces = corpus_pipeline.run(spark, f"{data_root}/{folder}").collect()
    assert {r.doc_id for r in pieces} == kept
    packed = defaultdict(int)
    for r in pieces:
        packed[r.doc_id] += len(r.text or "")
        assert "token = \"ghp_" not in (r.text or "").replace(REDACTED, "")
    assert packed == {i: sum(map(len, own)) for i, own in texts.items()}
