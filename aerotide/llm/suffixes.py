"""Removal of later copies of byte strings, by longest previous factors.

A byte goes if a string of ``length`` bytes that covers it also starts in a
document with a smaller id; the first document with a string keeps it.

In suffix order (all suffixes sorted by their bytes) the longest match of a
suffix with any earlier document lies at the nearest neighbour above or below
that comes from a smaller id. These previous and next smaller places give the
longest previous factor of every suffix without comparing pairs.

One suffix array of a whole corpus fits no machine. Suffixes therefore meet by
a winnowed anchor, which equal strings share, and only stretches of text whose
anchor occurs elsewhere take part. Equal stretches merge before they are
sorted: the smallest id keeps its copy, for the others an earlier copy is
known. The sort then finds the strings at the edges of repeats and in
stretches that match only in part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.llm.anchors import anchored_runs
from aerotide.llm.packed import exchange, group_starts, pack, packed_schema, partitions, target_part
from aerotide.llm.storage import row_key, stored
from aerotide.llm.text_arrays import WORD_CODE, slices, text_bytes, text_of_each
from aerotide.sources.tables import read_table

LENGTH_BYTES = 50
SEED_BYTES = 16
# So many suffixes are sorted at once, unless one anchor has more.
SORTED_SUFFIXES = 200_000
# Bytes take eight times their room while they are hashed.
BLOCK_BYTES = 1 << 20
LAST = np.iinfo(np.int64).max  # stands for a missing id: after all others

FIELDS = {"seed": "long", "stretch": "int", "doc": "long", "place": "long", "start": "int", "windows": "int"}
FOUND_SCHEMA = "doc long, place long, start int, windows int, seed long, later boolean"
STRETCH_SCHEMA = "part int, doc long, place long, start int, seed long, bytes binary"


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For every place the nearest place before it with a smaller value, or -1.

    All places jump along the answers found so far at once, which takes about
    as many steps as the logarithm of their number.
    """
    found = np.arange(-1, len(values) - 1)
    unsure = np.arange(1, len(values))
    while len(unsure):
        unsure = unsure[(found[unsure] >= 0) & (values[found[unsure]] >= values[unsure])]
        found[unsure] = found[found[unsure]]
    return found


def earlier_matches(suffixes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Marks the suffixes whose longest previous factor has their full width.

    ``suffixes`` are byte strings of one width, ``places`` the order of the
    documents they come from; a previous factor has a smaller place.
    """
    order = np.lexsort((places, suffixes))
    ranked, place = suffixes[order], places[order]
    above = previous_smaller(place)
    below = len(place) - 1 - previous_smaller(place[::-1])[::-1]
    matched = (above >= 0) & (ranked[above] == ranked)
    inside = below < len(place)
    matched[inside] |= ranked[below[inside]] == ranked[inside]
    result = np.empty(len(order), bool)
    result[order] = matched
    return result


def _later_copies(records: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Records sorted by seed, stretch and place; which have an earlier copy; which begin a stretch."""
    order = np.lexsort((records["place"], records["stretch"], records["seed"]))
    records = {name: values[order] for name, values in records.items()}
    first = group_starts(records["seed"], records["stretch"])
    earliest = records["place"][np.flatnonzero(first)][np.cumsum(first) - 1]
    return records, records["place"] > earliest, first


def _runs_of_texts(length: int, parts: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, limit=BLOCK_BYTES):
                data, bounds = text_bytes(piece.column("text"))
                runs = anchored_runs(WORD_CODE[data], bounds, length, min(SEED_BYTES, length))
                if not len(runs.text):
                    continue
                records, later, _ = _later_copies({
                    "seed": runs.seed.view(np.int64), "stretch": (runs.stretch >> np.uint64(33)).astype(np.int32),
                    "doc": piece.column("doc").to_numpy()[runs.text], "place": piece.column("place").to_numpy()[runs.text],
                    "start": runs.start, "windows": runs.windows})
                # A later copy needs no partner: it is marked by a negative count and spreads by document.
                records["windows"] = np.where(later, -records["windows"], records["windows"])
                by_text = np.lexsort((records["start"], records["doc"]))
                records = {name: values[by_text] for name, values in records.items()}
                keys = np.where(records["windows"] < 0, records["doc"], records["seed"]).view(np.uint64)
                yield pack(keys, parts, FIELDS, records)

    return work


def _resolve(records: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Runs with an earlier copy, and first copies whose anchor has other stretches round it."""
    settled = records["windows"] < 0
    known = {name: values[settled] for name, values in records.items()}
    live, later, first = _later_copies({name: values[~settled] for name, values in records.items()})
    anchor = np.cumsum(group_starts(live["seed"])) - 1
    varied = np.bincount(anchor, weights=first)[anchor] > 1 if len(anchor) else np.zeros(0, bool)
    keep = later | varied
    columns = [np.concatenate((np.abs(known[name]) if name == "windows" else known[name], live[name][keep]))
               for name in ("doc", "place", "start", "windows", "seed")]
    columns.append(np.concatenate((np.ones(len(known["doc"]), bool), later[keep])))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "place", "start", "windows", "seed", "later"])


def _listed(piece: pa.RecordBatch) -> tuple[np.ndarray, pa.StructArray]:
    runs = piece.column("runs")
    return text_of_each(np.append(0, np.cumsum(runs.value_lengths().fill_null(0).to_numpy()))), runs.flatten()


def _stretches(length: int, parts: int):
    """The bytes of the listed runs, addressed to the partition of their anchor."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, limit=BLOCK_BYTES):
                data, bounds = text_bytes(piece.column("text"))
                text, flat = _listed(piece)
                start = flat.field("start").to_numpy()
                first = bounds[text] + start
                sizes = flat.field("windows").to_numpy() + length - 1
                offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
                source = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], sizes)
                seed = flat.field("seed").to_numpy()
                taken = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[source])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(target_part(seed, parts)), pa.array(piece.column("doc").to_numpy()[text]), pa.array(piece.column("place").to_numpy()[text]),
                     pa.array(start), pa.array(seed), taken],
                    ["part", "doc", "place", "start", "seed", "bytes"])

    return work


def _portions(seeds: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Rows in portions of about SORTED_SUFFIXES in all, those of one anchor together."""
    order = np.argsort(seeds, kind="stable")
    first = group_starts(seeds[order])
    before = np.cumsum(sizes[order]) - sizes[order]
    portion = before[np.flatnonzero(first)][np.cumsum(first) - 1] // SORTED_SUFFIXES
    yield from np.split(order, np.flatnonzero(np.diff(portion)) + 1)


def _sort_suffixes(length: int):
    """Longest previous factors among the stretches of a partition."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        collected = [b for b in batches if b.num_rows]
        if not collected:
            return
        table = pa.Table.from_batches(collected).combine_chunks()
        data, bounds = text_bytes(table["bytes"].chunk(0))
        doc, place, start, seed = (table[name].to_numpy() for name in ("doc", "place", "start", "seed"))
        windows = np.lib.stride_tricks.sliding_window_view(data, length)
        for rows in _portions(seed, np.diff(bounds) - length + 1):
            counts = bounds[rows + 1] - bounds[rows] - length + 1
            owner = np.repeat(rows, counts)
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            suffixes = windows[bounds[owner] + offset].view(f"S{length}").ravel()
            hit = np.flatnonzero(earlier_matches(suffixes, place[owner]))
            fresh = np.ones(len(hit), bool)
            fresh[1:] = (np.diff(hit) != 1) | (owner[hit][1:] != owner[hit][:-1])
            first = np.flatnonzero(fresh)
            at = owner[hit[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[at]), pa.array((start[at] + offset[hit[first]]).astype(np.int32)),
                 pa.array(np.diff(np.append(first, len(hit))).astype(np.int32))], ["doc", "start", "windows"])

    return work


def _cut(length: int):
    """Remove the bytes that the listed runs cover."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, limit=BLOCK_BYTES):
                data, bounds = text_bytes(piece.column("text"))
                text, flat = _listed(piece)
                first = bounds[text] + flat.field("start").to_numpy()
                depth = np.zeros(len(data) + 1, np.int32)
                np.add.at(depth, first, 1)
                np.add.at(depth, first + flat.field("windows").to_numpy() + length - 1, -1)
                keep = np.cumsum(depth)[:-1] == 0
                kept, spans = [], []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    here = keep[a:b]
                    kept.append(data[a:b][here].tobytes())
                    edges = np.flatnonzero(np.diff(np.concatenate(([True], here, [True]))))
                    spans.append([{"first": int(x), "last": int(y)} for x, y in edges.reshape(-1, 2)])
                sizes = np.diff(bounds)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(sizes), pa.array(sizes - np.array([len(k) for k in kept])),
                     pa.array(kept, pa.binary()),
                     pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))],
                    ["doc_id", "n_bytes", "n_removed", "kept_bytes", "removed_spans"])

    return work


def remove_later_copies(docs: DataFrame, length: int = LENGTH_BYTES) -> DataFrame:
    """Each document without the bytes that an earlier document already has.

    ``docs`` has ``doc_id`` (a long) and ``text``; other columns are ignored.
    Returns doc_id, n_bytes, n_removed, kept_bytes (the remaining UTF-8 bytes;
    a cut may fall inside a character, hence no string) and removed_spans
    (maximal byte ranges [first, last)).

    A null text counts as empty. Rows that share an id are no earlier copies
    of each other. A row without an id comes after all others. An empty table
    gives an empty one.
    """
    parts = partitions(docs)
    # Both joins below take the same columns, so that Spark shuffles the texts once.
    keyed = docs.select("doc_id", "text", row_key().alias("doc"), F.coalesce("doc_id", F.lit(int(LAST))).alias("place"))
    runs = keyed.select("doc", "place", "text").mapInArrow(_runs_of_texts(length, parts), packed_schema(FIELDS))
    found = stored(exchange(runs, parts, FIELDS, _resolve, FOUND_SCHEMA), "later-copies")
    unclear = found.where("not later").groupBy("doc").agg(F.collect_list(F.struct("start", "windows", "seed")).alias("runs"))
    stretches = keyed.join(unclear, "doc").mapInArrow(_stretches(length, parts), STRETCH_SCHEMA)
    parted = stretches.repartitionById(parts, "part").mapInArrow(_sort_suffixes(length), "doc long, start int, windows int")
    copies = found.where("later").select("doc", "start", "windows").unionByName(parted)
    listed = copies.groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    return keyed.join(listed, "doc", "left").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, kept_bytes binary, removed_spans array<struct<first long, last long>>")


def later_copies(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document after removing 50-byte strings of earlier documents, as a digest."""
    found = remove_later_copies(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed_spans").cast("long").alias("n_spans"),
                        F.sha2("kept_bytes", 256).alias("kept_sha256"))
