"""Benchmark passages in documents against edit distances worked out plainly."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from aerotide.llm.decontaminate import EDIT_RATE, alignment, drop_contaminated, find_benchmark_passages
from tests.llm.corpus import documents, made_up_docs


def fewest_edits(item: bytes, text: bytes) -> int:
    """Least edit distance between the item and any part of the text."""
    row = [0] * (len(text) + 1)
    for a in item:
        new = [row[0] + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


@settings(deadline=None, max_examples=300)
@given(st.text("ab", min_size=4, max_size=12), st.text("ab", max_size=5), st.integers(0, 3))
def test_alignment(item, extra, budget):
    rng = random.Random(item + extra)
    region = list(item) + list(extra)
    for _ in range(budget):
        region[rng.randrange(len(region))] = "b"
    a, b = (np.frombuffer("".join(x).encode(), np.uint8) for x in (item, region))
    fewest = fewest_edits(a.tobytes(), b.tobytes())
    found = alignment(a, b, budget)
    assert (found is None) == (fewest > budget)
    if found:
        assert found[0] == fewest == fewest_edits(a.tobytes(), b.tobytes()[found[1]:found[2]])


def test_finds_every_passage_within_its_budget(spark):
    rng = random.Random(4)
    items = [(i, " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(rng.randint(3, 25)))) for i in range(12)]
    pairs = [(i, t) for i, t in made_up_docs(3, count=30)] + [(90, "um zwölf."), (91, "zwolf"), (92, "x7Q"), (93, "7 q")]
    for k in range(60):
        text = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, len(text) // 9)):
            at = rng.randrange(len(text))
            text[at:at + 1] = rng.choice(["", "x", "yz", "A"])
        lead, tail = (" ".join(rng.choices(["foo", "bar", "baz"], k=rng.randint(0, 20))) for _ in range(2))
        pairs.append((100 + k, lead + "".join(c.upper() if c.isascii() else c for c in text) + tail))
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "Zwölf"), (93, "7q"), (None, "no id at all"), items[0]], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_passages(documents(spark, pairs), benchmark).collect()}

    def plain(text):
        return "".join(c.lower() if c.isascii() else c for c in text.replace("\n", " ").replace("\t", " ").replace("\r", " ")
                       .replace("\x0b", " ").replace("\x0c", " ")).encode()

    expected = {(d, i) for d, t in pairs for i, item in items
                if fewest_edits(plain(item), plain(t or "")) <= int(len(item.encode()) * EDIT_RATE)}
    expected |= {(90, 92), (92, 93)}
    assert found == expected and len(expected) > 20


def test_long_parts_of_an_item(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(200)]
    held = {1: words[:50], 2: words[9:80], 3: words[120:], 4: words[:15], 5: words, 6: words[60:125]}
    pairs = [(i, "before " + " ".join(w) + " after") for i, w in held.items()]
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words))], "item_id long, text string")
    found = find_benchmark_passages(documents(spark, pairs), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d, i) for d in (1, 2, 3, 5, 6) for i in (1, 2)}
    texts = dict(pairs)
    exact = [r for r in found if r.edits == 0]
    assert exact and all(texts[r.doc_id][r.first:r.last] == " ".join(words)[r.part_first:r.part_last] for r in exact)


def test_contaminated_documents_go(spark):
    item = "the quick brown fox jumps over the lazy dog again and again"
    pairs = [(1, f"so {item}!"), (2, "clean"), (3, None), (2, "clean"), (None, item.replace("lazy", "lazi"))]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = drop_contaminated(documents(spark, pairs), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 2, 3]
    assert drop_contaminated(documents(spark, pairs), benchmark.limit(0)).count() == 5
    assert find_benchmark_passages(documents(spark, []), benchmark).collect() == []
