"""Benchmark passages in documents, found despite small edits.

A passage of m characters that was copied with at most e edits still shares
m - q + 1 - q * e of its character q-grams with the copy (the q-gram lemma),
and all of them lie within e diagonals of each other. Benchmark items are cut
into parts, so that a long piece of an item is found as well. The q-grams of
parts and documents are joined, the shared ones are counted in overlapping
diagonal bands, and only regions that reach the bound are aligned, within the
band.

Documents first pass a filter of fixed size that knows which q-grams the
benchmark has. Only the surroundings of passages rich in them go further.

Texts are compared as UTF-8 bytes with A-Z in lower case and every blank as a
space, which keeps positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.llm.storage import row_key, stored
from aerotide.llm.text_arrays import slices, text_bytes, text_of_each
from aerotide.sources.tables import read_table

EDIT_RATE = 0.07
# Items are cut into parts of this many bytes; the last one is up to twice as long.
PART_BYTES = 150
# A part uses the longest q-grams of which its edits leave at least one.
GRAM_SIZES = (12, 7, 4, 2, 1)
FILTER_BITS = 26

PART_SCHEMA = "item_id long, part_first int, part_last int, data binary, budget int, gram int, needed int"
GRAM_SCHEMA = "part long, code long, slot long, at int, budget int, needed int"
AREA_SCHEMA = "doc_id long, doc long, start int, area binary, codes array<long>, places array<int>"
MATCH_SCHEMA = "doc_id long, doc long, part long, first int, last int, edits int"


def normal(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII letters and plain spaces, byte for byte."""
    data = np.where((data - np.uint8(65)) < 26, data + np.uint8(32), data)
    return np.where((data - np.uint8(9)) < 5, np.uint8(32), data)


def grams(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit code of the ``size`` bytes (12 at most) from each place on."""
    count = len(data) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    padded = np.concatenate((data, np.zeros(12, np.uint8)))
    head = np.ndarray((count,), "<u8", padded, strides=(1,)) & np.uint64((1 << 8 * min(size, 8)) - 1)
    tail = np.ndarray((count,), "<u4", padded, offset=8, strides=(1,)) & np.uint32((1 << 8 * max(size - 8, 0)) - 1)
    return head * np.uint64(0xD6E8FEB86659FD93) + tail * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size)


def _slot(codes: np.ndarray) -> np.ndarray:
    """The bit of the filter that stands for a code."""
    return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def alignment(item: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits between ``item`` and any part of ``region``, with the bounds of that part.

    Only diagonals within the region's slack are filled. None beyond ``budget``.
    """
    width = len(region) - len(item) + 2 * budget + 1  # diagonals -budget .. len(region) - len(item) + budget
    if width < 1:  # too short a region
        return None
    far = len(item) + len(region)
    places = np.arange(width) - budget  # column on each diagonal at row 0
    inside = (places >= 0) & (places <= len(region))
    cost, origin = np.where(inside, 0, far), places.copy()
    steps = np.arange(width)
    for row, byte in enumerate(item, 1):
        column = places + row
        valid = (column >= 0) & (column <= len(region))
        other = region[np.clip(column - 1, 0, len(region) - 1)] != byte
        diagonal = np.where(column > 0, cost + other, far)
        dropped = np.append(cost[1:] + 1, far)
        best = np.where(valid, np.minimum(diagonal, dropped), far)
        begin = np.where(diagonal <= dropped, origin, np.append(origin[1:], 0))
        # Added bytes move along the row: the least of cost minus distance so far.
        ahead = best - steps
        least = np.minimum.accumulate(ahead)
        source = np.maximum.accumulate(np.where(ahead == least, steps, 0))
        cost, origin = np.where(valid, least + steps, far), begin[source]
    last = int(np.argmin(cost))
    if cost[last] > budget:
        return None
    return int(cost[last]), int(origin[last]), int(places[last] + len(item))


def _cut(rate: float):
    """Items to parts, each with its edit budget, its q-gram size and the shared q-grams that the lemma asks for."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                data, bounds = text_bytes(piece.column("text"))
                data, rows = normal(data), []
                for item, low, high in zip(piece.column("item_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    starts = [low + PART_BYTES * i for i in range(max(1, (high - low) // PART_BYTES))]
                    for first, last in zip(starts, [*starts[1:], high]):
                        size, budget = last - first, int((last - first) * rate)
                        gram = next((q for q in GRAM_SIZES if q * (budget + 1) <= size), None)
                        if gram:  # none for an empty item
                            rows.append((item, first - low, last - low, data[first:last].tobytes(), budget, gram, size - gram + 1 - gram * budget))
                columns = list(zip(*rows)) or [()] * 7
                types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["item_id", "part_first", "part_last", "data", "budget", "gram", "needed"])

    return work


def _part_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, gram, budget, needed in zip(*[batch.column(c).to_pylist() for c in ("part", "data", "gram", "budget", "needed")]):
            codes = grams(np.frombuffer(data, np.uint8), gram)
            same = np.ones(len(codes), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(same * part), pa.array(codes.view(np.int64)), pa.array(_slot(codes) + 1), pa.array(np.arange(len(codes), dtype=np.int32)),
                 pa.array((same * budget).astype(np.int32)), pa.array((same * needed).astype(np.int32))],
                ["part", "code", "slot", "at", "budget", "needed"])


def _areas(known, sizes: list[int], reach: int, least: int):
    """Areas of documents with at least ``least`` q-grams that the filter knows, none further than ``reach`` from the next."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(known.value, np.uint8)
        for batch in batches:
            for piece in slices(batch):
                data, bounds = text_bytes(piece.column("text"))
                data, text = normal(data), text_of_each(bounds)
                places, codes = [], []
                for size in sizes:
                    values = grams(data, size)
                    slot = _slot(values)
                    near = np.flatnonzero(bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
                    near = near[text[near] == text[near + size - 1]]
                    places.append(near)
                    codes.append(values[near])
                place, code = np.concatenate(places), np.concatenate(codes)
                order = np.argsort(place, kind="stable")
                place, code = place[order], code[order]
                fresh = np.ones(len(place), bool)
                fresh[1:] = (np.diff(place) > reach) | (text[place[1:]] != text[place[:-1]])
                first = np.flatnonzero(fresh)
                count = np.diff(np.append(first, len(place)))
                kept = np.repeat(count >= least, count)
                first, count = first[count >= least], count[count >= least]
                owner = text[place[first]]
                low = np.maximum(bounds[owner], place[first] - reach)
                high = np.minimum(bounds[owner + 1], place[first + count - 1] + reach)
                offsets = pa.array(np.append(0, np.cumsum(count)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(pa.array(owner)), piece.column("doc").take(pa.array(owner)), pa.array((low - bounds[owner]).astype(np.int32)),
                     pa.array([data[a:b].tobytes() for a, b in zip(low, high)], pa.binary()),
                     pa.ListArray.from_arrays(offsets, pa.array(code[kept].view(np.int64))),
                     pa.ListArray.from_arrays(offsets, pa.array((place[kept] - np.repeat(low, count)).astype(np.int32)))],
                    ["doc_id", "doc", "start", "area", "codes", "places"])

    return work


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in range(batch.num_rows):
            doc_id, doc, start, area, part, data, budget, band = (batch.column(c)[row].as_py() for c in (
                "doc_id", "doc", "start", "area", "part", "data", "budget", "band"))
            # A match may begin an edit budget before the band and end one after it.
            low = max(0, band * (budget + 1) - budget)
            region = area[low:max(low, (band + 2) * (budget + 1) + len(data) + budget)]
            exact = region.find(data)
            match = (0, exact, exact + len(data)) if exact >= 0 else alignment(np.frombuffer(data, np.uint8), np.frombuffer(region, np.uint8), budget)
            if match:
                found.append((doc_id, doc, part, start + low + match[1], start + low + match[2], match[0]))
        columns = list(zip(*found)) or [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.int32()] * 3)],
                                         ["doc_id", "doc", "part", "first", "last", "edits"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, rate: float = EDIT_RATE) -> DataFrame:
    """Where documents contain a part of a benchmark item with at most ``rate`` edits a byte.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. An item under 300 bytes is one part
    and must be there as a whole; of longer ones every piece of 450 bytes is
    found, and shorter ones from 150 bytes on if they hold a whole part.

    Returns one row for each place: doc_id, doc (a key of the row), item_id,
    part_first and part_last (byte range in the item), first and last (byte
    range in the document) and edits. Repeated rows are reported once. Null and
    empty texts and items contain nothing and are found nowhere.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    parts = stored(items.mapInArrow(_cut(rate), PART_SCHEMA).withColumn("part", F.xxhash64("data")), "benchmark-parts")
    # Equal parts of several items are looked for once.
    different = parts.select("part", "data", "budget", "gram", "needed").dropDuplicates(["part"])
    part_grams = stored(different.mapInArrow(_part_grams, GRAM_SCHEMA), "benchmark-grams")
    filled = part_grams.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    known = bytearray(1 << FILTER_BITS - 3)
    for bucket, bits in filled.collect():  # at most the filter's 8 MB
        known[(bucket - 1) * len(bits):bucket * len(bits)] = bits
    limits = different.agg(F.collect_set("gram"), F.max(F.octet_length("data") + F.col("budget")), F.min("needed")).first()
    sizes, reach, least = sorted(limits[0]), limits[1] or 0, limits[2] or 1
    if not sizes:
        sizes = [GRAM_SIZES[0]]
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("doc"), "text")
    areas = stored(keyed.mapInArrow(_areas(spark.sparkContext.broadcast(bytes(known)), sizes, reach + GRAM_SIZES[0], least), AREA_SCHEMA)
                   .dropDuplicates(["doc", "start"]), "benchmark-areas")

    shared = areas.select("doc", "start", F.explode(F.arrays_zip("codes", "places")).alias("hit")).select(
        "doc", "start", F.col("hit.codes").alias("code"), F.col("hit.places").alias("place")).join(part_grams, "code")
    # Bands are two spans wide and begin at every span, so any e diagonals lie within one.
    band = F.floor((F.col("place") - F.col("at")) / (F.col("budget") + 1))
    regions = (shared.select("doc", "start", "part", "needed", F.explode(F.array(band, band - 1)).alias("band"))
               .groupBy("doc", "start", "part", "band").agg(F.count("*").alias("shared"), F.first("needed").alias("needed"))
               .where("shared >= needed").select("doc", "start", "part", "band"))
    matches = (regions.join(areas.drop("codes", "places"), ["doc", "start"]).join(different.select("part", "data", "budget"), "part")
               .mapInArrow(_align, MATCH_SCHEMA))
    # Neighbouring bands find the same place.
    places = matches.groupBy("doc_id", "doc", "part", "last").agg(F.min(F.struct("edits", "first")).alias("best"))
    return places.join(parts.select("part", "item_id", "part_first", "part_last"), "part").select(
        "doc_id", "doc", "item_id", "part_first", "part_last", "best.first", "last", "best.edits")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, rate: float = EDIT_RATE) -> DataFrame:
    """``docs`` without those that contain a part of a benchmark item; all columns stay."""
    hits = find_benchmark_passages(docs, benchmark, rate).select(F.col("doc").alias("_doc")).distinct()
    keyed = docs.withColumn("_key", row_key())
    return keyed.join(hits, F.col("_key") == F.col("_doc"), "left_anti").select(*docs.columns)


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every place where a document contains a part of a benchmark item, exactly or with up to 7 % edits."""
    return find_benchmark_passages(read_table(spark, base, "documents"), read_table(spark, base, "benchmark")).drop("doc")
