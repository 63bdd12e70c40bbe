"""The factorisation machine: its identity, its gradient's effect, and held-out accuracy."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa

from aerotide.llm.factor_model import FACTORS, FEATURES, Model, features, quality_scores, raw_scores, score_documents, train
from tests.llm.corpus import documents, made_up_docs


def test_sum_of_squares_equals_all_pairs():
    rng = np.random.default_rng(1)
    model = Model(0.3, rng.normal(0, 1, (FEATURES, 1 + FACTORS)).astype(np.float32))
    texts = pa.array(["one two three", None, "", "A b! #c\nd 12 one one"])
    some = features(texts)
    ends = np.append(some.first[1:], len(some.number))
    expected = []
    for a, b in zip(some.first, ends):
        x, rows = some.value[a:b].astype(float), model.table[some.number[a:b]].astype(float)
        pairs = sum(x[i] * x[j] * rows[i, 1:] @ rows[j, 1:] for i, j in combinations(range(b - a), 2))
        expected.append(model.bias + x @ rows[:, 0] + pairs)
    assert np.allclose(raw_scores(model, some)[0], expected, rtol=1e-4)


def test_held_out_accuracy(spark, small_dir):
    base = small_dir.replace("sf0.001", "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(base + "/labels.parquet").collect()}
    rows = quality_scores(spark, base).collect()
    held = [r for r in rows if r.held_out and r.doc_id in labels]
    assert len(held) > 80 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == labels[r.doc_id] for r in held]) > 0.95


def test_odd_rows_and_missing_labels(spark):
    pairs = made_up_docs(1) + [(None, None), (3, "x"), (3, "x")]
    model = train(spark.createDataFrame([], "doc_id long, text string, quality int"))
    scores = score_documents(documents(spark, pairs), model).collect()
    assert len(scores) == len(pairs) and {r.score for r in scores} == {0.5}
    assert score_documents(documents(spark, []), model).collect() == []
