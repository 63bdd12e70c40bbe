"""Later copies of byte strings against a brute-force search."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aerotide.llm.suffixes import earlier_matches, previous_smaller, remove_later_copies
from tests.llm.corpus import documents, made_up_docs


def brute_force(pairs, length):
    texts = [(float("inf") if i is None else i, (t or "").encode()) for i, t in pairs]
    first: dict[bytes, float] = {}
    for i, b in texts:
        for j in range(len(b) - length + 1):
            first[b[j:j + length]] = min(i, first.get(b[j:j + length], i))
    out = []
    for (doc_id, _), (i, b) in zip(pairs, texts):
        gone = np.zeros(len(b) + 2, bool)
        for j in range(len(b) - length + 1):
            if first[b[j:j + length]] < i:
                gone[j + 1:j + 1 + length] = True
        spans = int(np.count_nonzero(np.diff(gone.astype(int)) == 1))
        out.append((doc_id, len(b), int(gone.sum()), bytes(x for x, g in zip(b, gone[1:]) if not g), spans))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed,length,vocabulary", [(1, 50, 40), (2, 20, 5), (3, 17, 2)])
def test_removes_exactly_the_later_copies(spark, seed, length, vocabulary):
    pairs = made_up_docs(seed, count=45, vocabulary=vocabulary, longest=80)
    pairs += pairs[10:13] + [(None, pairs[20][1]), (pairs[5][0], pairs[21][1]), (None, "ab" * 60)]
    found = remove_later_copies(documents(spark, pairs), length)
    actual = sorted([(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept_bytes), len(r.removed_spans)) for r in found.collect()], key=str)
    assert actual == brute_force(pairs, length)


def test_empty_table(spark):
    assert remove_later_copies(documents(spark, [])).collect() == []


@given(st.lists(st.integers(0, 6), max_size=60))
def test_previous_smaller(values):
    expected = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(len(values))]
    assert previous_smaller(np.array(values, np.int64)).tolist() == expected


@given(st.lists(st.tuples(st.text("ab", min_size=3, max_size=3), st.integers(0, 4)), min_size=1, max_size=40))
def test_neighbours_in_suffix_order_find_every_earlier_match(items):
    strings = np.array([s.encode() for s, _ in items], "S3")
    expected = [any(t == s and q < p for t, q in items) for s, p in items]
    assert earlier_matches(strings, np.array([p for _, p in items])).tolist() == expected
