"""The corpus pipeline end to end on made-up documents; its credential is made up too."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA


def prose(start, count=60):
    return " ".join(f"word{i}" for i in range(start, start + count))


def test_each_stage_takes_effect(spark, tmp_path):
    leak = "a benchmark question that nobody should train on, with its answer"
    key = "AKIA" + "ABCDEFGH23456789"
    rows = [(1, prose(0), "en", "a", 0), (2, prose(0) + " more", "en", "b", 0), (3, f"{prose(100)} {leak} {prose(200)}", "en", "a", 0),
            (4, f"{prose(300)} {key}", "en", "a", 0), (5, "too short", "en", "a", 0), (6, None, None, None, None)]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 3, 4], [1, 3, 4], [1, 4], [1, 4]]
    assert {r.text for r in docs.collect()} == {prose(0), f"{prose(300)} [SECRET]"}
    digests = {r.doc_id: hashlib.sha256(r.text.encode()).hexdigest() for r in docs.collect()}
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == [1, 4] and {r.doc_id: r.decoded_sha256 for r in rows} == digests
