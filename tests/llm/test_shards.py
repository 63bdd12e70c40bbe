"""Placement by the weighted hash tree: shares, movement and slots."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aerotide.llm.shards import document_shards, even_tree, numbering_block, place_documents, placed
from tests.llm.corpus import documents, made_up_docs


def test_weights_and_movement(spark):
    old = {0: {0: {0: 1.0, 1: 2.0}, 1: {2: 1.0}}, 1: {2: {3: 3.0, 4: 1.0, 9: 0.0}}}
    changed = {
        "swapped": {0: {0: {0: 2.0, 1: 1.0}, 1: {2: 1.0}}, 1: {2: {3: 3.0, 4: 1.0, 9: 0.0}}},
        "heavier": {0: {0: {0: 1.0, 1: 4.0}, 1: {2: 1.0}}, 1: {2: {3: 3.0, 4: 1.0, 9: 0.0}}},
        "region": old | {7: {5: {12: 2.0}}},
    }
    rows = spark.range(20000).select(placed(F.col("id"), old).alias("old"), *[placed(F.col("id"), t).alias(n) for n, t in changed.items()]).collect()
    for name, tree in (("old", old), *changed.items()):
        share = Counter((r[name].region, r[name].rack, r[name].shard) for r in rows)
        weights = {(region, rack, s): w for region, racks in tree.items() for rack, shards in racks.items() for s, w in shards.items() if w}
        assert share.keys() == weights.keys()
        assert all(abs(share[k] / 20000 - w / sum(weights.values())) < 0.02 for k, w in weights.items())
    # Weights swapped inside a rack move nothing out of it, and nothing elsewhere.
    moved = [r for r in rows if r.old != r.swapped]
    assert moved and all(r.old.rack == r.swapped.rack == 0 for r in moved)
    # A heavier region only gains, and nothing moves inside the other one.
    moved = [r for r in rows if r.old != r.heavier]
    assert moved and all(r.heavier.region == 0 for r in moved)
    assert all(r.heavier.shard == 1 for r in moved if r.old.rack == r.heavier.rack)
    # A new region takes documents only into itself.
    moved = [r for r in rows if r.old != r.region]
    assert moved and all(r.region.shard == 12 for r in moved)
    with pytest.raises(ValueError):
        placed(F.col("id"), {0: {0: {0: 0.0}}})


def assert_sound(rows, texts):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = Counter((r.doc_id, r["size"], r.text_crc32) for r in rows)
    assert sizes == Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts)


def test_documents(spark, small_dir):
    assert_sound(document_shards(spark, small_dir).collect(),
                 [(r.doc_id, r.text) for r in spark.read.parquet(small_dir + "/documents.parquet").collect()])
    pairs = made_up_docs(3) + [(None, None), (None, "x"), (4, "again"), (4, "again")]
    odd = documents(spark, pairs).withColumn("shard", F.lit("x")).withColumn("block", F.lit(0))
    assert_sound(place_documents(odd, even_tree(24), even_tree(25)).collect(), pairs)
    assert place_documents(documents(spark, []), even_tree(3)).collect() == []


def test_rows_without_an_id_spread_over_blocks(spark):
    docs = documents(spark, [(None, f"text {i}") for i in range(500)])
    assert docs.select(numbering_block()).distinct().count() > 100
