"""Repeated word passages against a brute-force search."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerotide.llm.passages import remove_repeated_passages
from tests.llm.corpus import documents, made_up_docs


def brute_force(pairs, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in pairs]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(pairs, words):
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((doc_id, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed,window,vocabulary", [(1, 35, 40), (2, 14, 5), (3, 12, 2), (4, 20, 3)])
def test_removes_exactly_the_repeated_windows(spark, seed, window, vocabulary):
    pairs = made_up_docs(seed, vocabulary=vocabulary)
    pairs += pairs[10:13] + [(None, pairs[20][1]), (None, "word " * 50)]  # repeated rows, rows without an id
    found = remove_repeated_passages(documents(spark, pairs).withColumn("runs", F.lit(1)).withColumn("doc", F.lit("x")), window)
    actual = sorted([tuple(r)[:4] for r in found.collect()], key=str)
    assert actual == brute_force(pairs, window)


def test_spans_are_maximal_repeats(spark):
    shared = " ".join(f"w{i}" for i in range(40))
    found = remove_repeated_passages(documents(spark, [(1, f"a b {shared} c"), (2, f"{shared} d"), (3, "e")]))
    spans = {r.doc_id: [tuple(s) for s in r.removed_spans] for r in found.collect()}
    assert spans == {1: [(2, 42)], 2: [(0, 40)], 3: []}


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
