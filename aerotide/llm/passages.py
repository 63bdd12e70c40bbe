"""Removal of word passages that repeat anywhere in a corpus, by seed and extend.

A passage counts as repeated if ``window`` consecutive words of it also start
at another place, in the same document or any other. All copies go.

Seeds are winnowed anchors of ``SEED_WORDS`` words. Documents meet where they
share an anchor; the match is extended to both sides of it as far as windows
that chose this anchor reach. Most matches cover such a stretch whole, which
one hash per stretch shows. Where only a part can match, because a passage
begins or ends there, the windows of one copy of each different stretch are
compared singly. Overlapping and adjacent matches merge into maximal repeats.

No step pairs up the members of a group: copies are recognised by grouping,
and what a block of a few megabytes of text can settle by itself is settled
before anything is shuffled. A passage in a third of all documents therefore
brings together as many records as there are blocks, not documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.llm.anchors import anchored_runs
from aerotide.llm.packed import exchange, group_starts, pack, packed_schema, partitions
from aerotide.llm.storage import row_key, stored
from aerotide.llm.text_arrays import RollingHash, Words, slices, text_of_each
from aerotide.sources.tables import read_table

WINDOW_WORDS = 35
SEED_WORDS = 12

# doc: key of the row; start, windows: the run; state: the sum of the marks below.
FIELDS = {"seed": "long", "stretch": "long", "doc": "long", "start": "int", "windows": "int", "state": "int"}
FOUND_SCHEMA = "doc long, start int, windows int, repeated boolean, open boolean"

REPEATED = 1  # another copy of the whole stretch is known
OPEN = 2      # other stretches share the anchor, so single windows must be compared
SEEKS = 4     # has to meet the records of other blocks that share its anchor
MARKER = 8    # tells those records that its block holds several stretches round the anchor


def _merge_block(records: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Settle within one block of text what can be settled there.

    Of equal stretches one stands for all. Where a block has several stretches
    round one anchor, they are open at once, and only a marker seeks others:
    each block sends at most one record for an anchor to where they meet.
    """
    order = np.lexsort((records["stretch"], records["seed"]))
    records = {name: values[order] for name, values in records.items()}
    first = group_starts(records["seed"], records["stretch"])
    first_of_seed = group_starts(records["seed"])
    copies = np.diff(np.append(np.flatnonzero(first), len(first)))[np.cumsum(first) - 1]
    seed = np.cumsum(first_of_seed) - 1
    varied = (np.bincount(seed, weights=first) > 1)[seed]
    records["state"] = REPEATED * (copies > 1) + first * np.where(varied, OPEN, SEEKS)
    marker = np.flatnonzero(first_of_seed & varied)
    return {name: np.concatenate((values, np.full(len(marker), SEEKS | MARKER) if name == "state" else values[marker]))
            for name, values in records.items()}


def _packed(records: dict[str, np.ndarray], parts: int) -> pa.RecordBatch:
    # Records that seek nothing spread by document.
    keys = np.where(records["state"] & SEEKS, records["seed"], records["doc"].view(np.uint64))
    return pack(keys, parts, FIELDS, {k: v.view(np.int64) if v.dtype == np.uint64 else v for k, v in records.items()})


def _resolve(records: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Repeated runs, and one run of each different stretch round a shared anchor, still open."""
    order = np.lexsort((records["stretch"], records["seed"], (records["state"] & SEEKS) == 0))
    records = {name: values[order] for name, values in records.items()}
    state = records["state"]
    seeking = int(np.count_nonzero(state & SEEKS))
    real = (state[:seeking] & MARKER) == 0
    seed, stretch = records["seed"][:seeking], records["stretch"][:seeking]
    first = group_starts(seed, stretch)
    group, anchor = np.cumsum(first) - 1, np.cumsum(group_starts(seed)) - 1
    copies = np.bincount(group, weights=real)[group] if seeking else np.zeros(0)
    varied = np.bincount(anchor, weights=first + 2 * ~real)[anchor] > 1 if seeking else np.zeros(0, bool)
    state[:seeking] |= REPEATED * (copies > 1) + OPEN * varied
    keep = ((state & MARKER) == 0) & ((state & (REPEATED | OPEN)) > 0)
    return pa.RecordBatch.from_arrays(
        [pa.array(records["doc"][keep]), pa.array(records["start"][keep]), pa.array(records["windows"][keep]),
         pa.array((state[keep] & REPEATED) > 0), pa.array((state[keep] & OPEN) > 0)],
        ["doc", "start", "windows", "repeated", "open"])


def _runs_of_texts(window: int, parts: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                words = Words(piece.column("text"))
                runs = anchored_runs(words.hashes, words.bounds, window, min(SEED_WORDS, window))
                doc = piece.column("doc").to_numpy()[runs.text]
                if len(doc):
                    yield _packed(_merge_block({"seed": runs.seed, "stretch": runs.stretch, "doc": doc,
                                                "start": runs.start, "windows": runs.windows}), parts)

    return work


def _windows_of_runs(window: int, parts: int):
    """The single windows of the listed runs, each as a run of its own."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                words = Words(piece.column("text"))
                runs = piece.column("runs")
                text = text_of_each(np.append(0, np.cumsum(runs.value_lengths().to_numpy())))
                flat = runs.flatten()
                start, count = flat.field("start").to_numpy(), flat.field("windows").to_numpy()
                each = np.repeat(np.arange(len(start)), count)
                offset = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                start = start[each] + offset
                first = words.bounds[text[each]] + start
                hashes = RollingHash(words.hashes).of(first, first + window)
                doc = piece.column("doc").to_numpy()[text[each]]
                if len(doc):
                    yield _packed(_merge_block({"seed": hashes, "stretch": hashes, "doc": doc,
                                                "start": start, "windows": np.ones(len(start), np.int64)}), parts)

    return work


def _cut(window: int):
    """Remove the words that the listed runs cover."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                words = Words(piece.column("text"))
                runs = piece.column("runs")
                lengths = runs.value_lengths().fill_null(0).to_numpy()
                text = text_of_each(np.append(0, np.cumsum(lengths)))
                flat = runs.flatten()
                first = words.bounds[text] + flat.field("start").to_numpy()
                last = first + flat.field("windows").to_numpy() + window - 1
                depth = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(depth, first, 1)
                np.add.at(depth, last, -1)
                keep = np.cumsum(depth)[:-1] == 0
                kept, spans = [], []
                for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                    here = keep[a:b]
                    kept.append(words.joined(a, b, here))
                    edges = np.flatnonzero(np.diff(np.concatenate(([True], here, [True]))))
                    spans.append([{"first": int(x), "last": int(y)} for x, y in edges.reshape(-1, 2)])
                total = np.diff(words.bounds)
                gone = np.array([sum(s["last"] - s["first"] for s in some) for some in spans], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(total), pa.array(gone), pa.array(kept, pa.binary()).cast(pa.string()),
                     pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))],
                    ["doc_id", "n_words", "n_removed", "kept_text", "removed_spans"])

    return work


def _by_doc(found: DataFrame) -> DataFrame:
    return found.groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the words of passages of ``window`` words or more that repeat.

    ``docs`` has ``doc_id`` (a long) and ``text``; other columns are ignored.
    Returns doc_id, n_words, n_removed, kept_text (kept words joined by one
    space) and removed_spans (word ranges [first, last), the maximal repeats).

    A null text has no words. Texts shorter than the window stay whole. A row
    given twice repeats itself, so its windows go in both; rows may share an
    id or lack one. An empty table gives an empty one.
    """
    parts = partitions(docs)
    # Both joins below take the same columns, so that Spark shuffles the texts once.
    keyed = docs.select("doc_id", "text", row_key().alias("doc"))
    schema = packed_schema(FIELDS)
    runs = keyed.select("doc", "text").mapInArrow(_runs_of_texts(window, parts), schema)
    found = stored(exchange(runs, parts, FIELDS, _resolve, FOUND_SCHEMA), "repeated-passages")
    unclear = keyed.join(_by_doc(found.where("open")), "doc")
    windows = unclear.mapInArrow(_windows_of_runs(window, parts), schema)
    singles = exchange(windows, parts, FIELDS, _resolve, FOUND_SCHEMA)
    repeats = _by_doc(found.where("repeated").unionByName(singles.where("repeated")))
    return keyed.join(repeats, "doc", "left").mapInArrow(
        _cut(window),
        f"doc_id {dict(keyed.dtypes)['doc_id']}, n_words long, n_removed long, kept_text string, "
        "removed_spans array<struct<first long, last long>>")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document after removing passages of 35 repeated words, as a digest."""
    found = remove_repeated_passages(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"),
                        F.size("removed_spans").cast("long").alias("n_spans"))
