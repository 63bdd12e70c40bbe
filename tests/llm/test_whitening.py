"""Whitening against NumPy's eigenvectors and exact whole-number sums."""

from __future__ import annotations

import numpy as np
import pytest

from aerotide.llm.whitening import eigenvectors, whiten_embeddings, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, component string"


@pytest.mark.parametrize("values", [[5.0, 1, 3, 2], [1.0] * 5, [2.0, 2, 2, 1, 1], [1e9, 1, 1e-3, 0], [0.0, 0], [-3.0, 3, 0, 0], [7.0],
                                    list(np.linspace(60, 61, 64)), [1 + 1e-9, 1.0, 1 - 1e-9]])
def test_eigenvectors(values):
    size = len(values)
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(size, size)))
    matrix = (turn * values) @ turn.T
    found = eigenvectors(matrix)
    assert np.allclose(found.T @ found, np.eye(size), atol=1e-13)
    left = found.T @ matrix @ found
    assert np.abs(left - np.diag(np.diag(left))).max() < 1e-13 * max(1e-9, np.abs(values).max()) * size
    assert np.allclose(np.sort(np.diag(left)), np.sort(values), atol=1e-12 * max(np.abs(values)))


def assert_whitened(rows, vectors):
    ids = sorted(vectors)
    x = [[int(np.floor(64 * float(np.float32(c)))) + 1000000 for c in vectors[i]] for i in ids]
    n, sums = len(ids), [sum(column) for column in zip(*x)]
    rest = np.array([[(n * v - s) / n for v, s in zip(row, sums)] for row in x])
    covariance = rest.T @ rest / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    count = min(32, int((values > 1e-9).sum()))
    found = {(r.vec_id, r.component): r for r in rows}
    assert sorted(found) == [(i, c + 1) for i in ids for c in range(count)]
    for c in range(count):
        expected = rest @ axes[:, c] / np.sqrt(values[c])
        got = np.array([found[i, c + 1].whitened for i in ids])
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-8
        assert abs(found[ids[0], c + 1].explained - values[c] / values.sum()) < 1e-12
    for i, row in zip(ids, x):
        assert found[i, 1].deviation == sum((n * v - s) ** 2 for v, s in zip(row, sums)) and found[i, 1].n == n
    assert len({r.identity_error for r in rows}) == 1 and rows[0].identity_error < 1e-9


def test_all_embeddings(spark, odd_dir):
    table = spark.read.parquet(odd_dir + "/embeddings.parquet").collect()
    sound = {r.vec_id: r.embedding for r in table
             if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)}
    assert_whitened(whitened_embeddings(spark, odd_dir).collect(), sound)


def test_odd_rows(spark):
    rng = np.random.default_rng(3)
    good = {i: [float(v) for v in rng.normal(size=5).astype(np.float32)] + [1.0] for i in range(40)}
    good[50] = good[3]
    bad = [None, [], [1.0], [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5]
    rows = [(i, v, None, "x") for i, v in good.items()] + [(100 + i, v, i, None) for i, v in enumerate(bad)]
    assert_whitened(whiten_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect(), good)


def test_nothing_to_whiten(spark):
    assert whiten_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten_embeddings(spark.createDataFrame([(1, [2.0, 3.0], 0, "")] * 3, SCHEMA)).collect() == []


def test_far_apart_values(spark):
    rows = [(i, [1e15 * (i % 2), float(i)], 0, "") for i in range(6)]
    assert {r.deviation for r in whiten_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()} == {None}
