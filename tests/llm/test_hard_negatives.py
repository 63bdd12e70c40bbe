"""Hard negatives and the cover tree against a comparison with every vector."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerotide.llm import cover_tree, hard_negatives
from aerotide.llm.hard_negatives import embedding_hard_negatives, mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, block string, anchor string"


def clustered(rng, count, dims, spread):
    centres = rng.normal(size=(4, dims)) * 100
    return np.floor(centres[rng.integers(0, 4, count)] + rng.normal(size=(count, dims)) * spread).astype(np.int64)


@pytest.mark.parametrize("dims, spread", [(3, 10.0), (3, 0.0), (40, 60.0), (12, 1e5)])
def test_search(dims, spread):
    rng = np.random.default_rng(dims)
    points, queries = clustered(rng, 3000, dims, spread), clustered(rng, 50, dims, spread)
    points[7:40], queries[3] = 0, 0
    ids = rng.permutation(3000)
    scores = queries @ points.T
    high = np.where(np.arange(50) % 3 == 0, np.inf, scores[np.arange(50), np.arange(50)])
    low = np.where(np.isinf(high), -np.inf, 0.8 * np.abs(high))
    found = list(zip(*(some.tolist() for some in cover_tree.search(
        cover_tree.build(points), queries, low, high, 6, ids, lambda asked, places: (asked[:, None] + places) % 4 > 0))))
    expected = []
    for q in range(50):
        fits = [p for p in range(3000) if low[q] <= scores[q, p] <= high[q] and (q + p) % 4]
        expected += [(q, p, scores[q, p]) for p in sorted(fits, key=lambda p: (-scores[q, p], ids[p]))[:6]]
    assert found == expected


def test_tree_covers_and_separates():
    points = clustered(np.random.default_rng(2), 5000, 4, 5.0)
    tree = cover_tree.build(points)
    assert (points[tree.order] == tree.points).all() and len(tree.first) > 20
    sphere = cover_tree._augmented(tree.points)
    for node, (first, last) in enumerate(zip(tree.first, tree.last)):
        angles = np.arccos(np.clip(sphere[first:last] @ sphere[tree.middle[node]], -1, 1))
        assert first <= tree.middle[node] < last and angles.max() <= tree.angle[node] + 1e-9


def brute_force(rows):
    """All rows: (id, label, vector), one for each id."""
    found = []
    for a, anchor_label, anchor in rows:
        if a % 100:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, label) for i, label, v in rows)
        for p, positive, _ in [s for s in scored if s[2] == anchor_label and s[1] != a][:5]:
            fits = [s for s in scored if s[2] != anchor_label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            found += [(a, positive, rank, negative, -p, -n) for rank, (n, negative, _) in enumerate(fits, 1)]
    return sorted(found)


def test_all_embeddings(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PORTION", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 3)
    rows = []
    for r in spark.read.parquet(odd_dir + "/embeddings.parquet").collect():
        if r.label is not None and r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding):
            rows.append((r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * c) for c in r.embedding]))
    got = sorted(map(tuple, embedding_hard_negatives(spark, odd_dir).collect()))
    assert got and got == brute_force(rows)


def test_odd_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(i * 10, int(rng.integers(0, 2)), v) for i, v in enumerate(clustered(rng, 120, 3, 40.0).tolist())]
    rows += [(5001 + i, i % 2, rows[10][2]) for i in range(9)]  # ties
    odd = [(None, 1, [1, 2, 3]), (9000, None, [1, 2, 3]), (9100, 1, None), (9200, 1, []), (9300, 1, [1])]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows + rows[:30] + odd], SCHEMA).repartition(3)
    got = mine_hard_negatives(frame, F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows)
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).collect() == []
    assert mine_hard_negatives(frame, F.lit(None).cast("boolean")).collect() == []
