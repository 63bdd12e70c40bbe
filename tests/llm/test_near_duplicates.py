"""Near-duplicate components against all pairs compared plainly."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerotide.llm import near_duplicates
from aerotide.llm.near_duplicates import boundary, candidate_keys, drop_near_duplicates, linked, near_duplicate_groups
from tests.llm.corpus import documents, made_up_docs


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(pairs):
    sets = [shingles(t) for _, t in pairs]
    group = list(range(len(pairs)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(pairs)):
        for j in range(i):
            if sets[i] and sets[j] and linked(len(sets[i] & sets[j]), len(sets[i]), len(sets[j])):
                group[root(i)] = root(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(pairs):
        known = [x for x in (smallest.get(root(i)), doc_id) if x is not None]
        smallest[root(i)] = min(known, default=None)
    return sorted(((d, len(s), smallest[root(i)]) for i, ((d, _), s) in enumerate(zip(pairs, sets))), key=str)


def edited_copies(seed, copies=40):
    """A large group of copies with a few changed words each, and short texts that differ by a word."""
    rng = random.Random(seed)
    base = [f"w{i}" for i in range(120)]
    out = []
    for i in range(copies):
        text = list(base)
        for _ in range(rng.randint(0, 6)):
            text[rng.randrange(len(text))] = f"x{rng.randrange(1000)}"
        out.append((1000 + i, " ".join(text[rng.randint(0, 5):])))
    short = [f"s{i}" for i in range(16)]
    return out + [(2000 + i, " ".join(short[rng.randint(0, 3):rng.randint(7, 16)])) for i in range(40)]


@pytest.mark.parametrize("seed,short_list", [(1, 8), (2, 3)])
def test_components_are_exact(spark, seed, short_list, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", short_list)
    pairs = made_up_docs(seed) + edited_copies(seed)
    pairs += pairs[10:13] + [(None, pairs[20][1]), (None, "lonely words without any id at all")]
    found = near_duplicate_groups(documents(spark, pairs).withColumn("class", F.lit("x")))
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()), key=str) == brute_force(pairs)


def test_links_are_followed_once(spark, monkeypatch):
    """Later links join the components found so far; following all links anew each time fills the driver with plans."""
    calls = []
    follow = near_duplicates.connected_components
    monkeypatch.setattr(near_duplicates, "connected_components", lambda *given: calls.append(1) or follow(*given))
    pairs = edited_copies(4, copies=12)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(spark, pairs)).collect()), key=str) == brute_force(pairs)
    assert len(calls) == 1


def test_one_of_each_group_stays(spark):
    pairs = made_up_docs(3) + edited_copies(3)
    kept = sorted(r.doc_id for r in drop_near_duplicates(documents(spark, pairs + pairs[20:24])).collect() if r.text and r.text.strip())
    assert kept == sorted({c for _, n, c in brute_force(pairs) if n})


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{c}{i}" for i in range(30)) for c in "abcdef"]
    pairs = [(None, texts[0]), (None, texts[1]), (None, texts[1] + " more"), (7, texts[2]), (7, texts[3]), (None, texts[4]), (9, texts[4]), (8, texts[5])]
    kept = [(r.doc_id, r.text[0]) for r in drop_near_duplicates(documents(spark, pairs)).collect()]
    assert sorted(kept, key=str) == sorted([(None, "a"), (None, "b"), (7, "c"), (7, "d"), (9, "e"), (8, "f")], key=str)


def test_linked_sets_share_a_key():
    rng = random.Random(5)
    rarity = np.arange(near_duplicates.COUNTERS, dtype=np.uint64) % np.uint64(9000)
    for _ in range(2000):
        a = {rng.getrandbits(64) for _ in range(rng.randint(1, 30))}
        b = set(rng.sample(sorted(a), max(1, int(len(a) * rng.uniform(0.8, 1))))) | {rng.getrandbits(64) for _ in range(rng.randint(0, 2))}
        if linked(len(a & b), len(a), len(b)):
            keys = [set(candidate_keys(np.array(sorted(s), np.uint64), rarity, 9).tolist()) for s in (a, b)]
            assert keys[0] & keys[1]


def test_sketches_never_overstate_a_difference():
    rng = random.Random(6)
    for _ in range(300):
        a = {rng.getrandbits(64) for _ in range(rng.randint(1, 900))}
        b = set(rng.sample(sorted(a), rng.randint(1, len(a)))) | {rng.getrandbits(64) for _ in range(rng.randint(0, 90))}
        bits = [near_duplicates.sketch(np.array(sorted(s), np.uint64)) for s in (a, b)]
        assert sum(int(x).bit_count() for x in (bits[0] ^ bits[1]).view(np.uint64)) <= len(a ^ b)


def test_boundary_grows_with_the_lists():
    rare, common = np.ones(near_duplicates.COUNTERS), np.ones(near_duplicates.COUNTERS)
    common[:50] = 1e5
    assert boundary(rare) < boundary(common)


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_the_original_leads_its_edited_copies():
    rng = random.Random(7)
    base = [rng.getrandbits(64) for _ in range(60)]
    sets = [base] + [[x for x in base if x != base[i]] + [rng.getrandbits(64)] for i in range(50)]
    sets += [[rng.getrandbits(64) for _ in range(60)]]
    bits = np.array([np.bitwise_xor.reduce(near_duplicates.sketch(np.array(sorted(s), np.uint64))) for s in sets])
    assert near_duplicates.leaders(bits, np.full(len(bits), 60)).tolist() == [0] * 51 + [51]
