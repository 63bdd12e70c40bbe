"""Near-duplicate documents by an exact Jaccard join of their word shingles.

Two documents link when their sets of 5-word shingles have a Jaccard
similarity of 0.8 or more. Documents with equal sets form a class, and only
classes are compared. Candidates come from two kinds of keys:

- A small set enumerates the subsets that any partner must share. Few exist,
  and they are far more telling than single shingles.
- A large set enters the inverted lists of its rarest shingles: a partner
  shares at least one of the rarest fifth.

The boundary between the two is the size at which enumerating subsets begins
to cost more than scanning lists, judged by how often shingles repeat.

Candidates are verified on their texts, unless their bit sketches, which never
overstate how much two sets differ, already rule a link out. Members of a short
list are compared with each other; in a long one, as copies in thousands make,
they are first compared with a leader: the member closest to what most of them
have in common, which is the original where copies differ from it in different
places. Members too far from one leader get another. The least shingles under
several hashes give further lists, so that a large group of copies becomes one
component at a cost in proportion to its size. Afterwards only members of a
list that are still in different components remain to be compared, in the same
way. No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.llm.packed import exchange, group_starts, pack, packed_schema, partitions
from aerotide.llm.storage import row_key, stored
from aerotide.llm.text_arrays import RollingHash, Words, mix, slices
from aerotide.operators.components import connected_components, with_more_edges
from aerotide.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
# Shingles are counted in a table of fixed size; it only sets their order, so shared counters do no harm.
COUNTERS = 1 << 20
COUNTER_BLOCKS = 16
RECORD_COST = 10
# Lists up to this length are compared pair by pair at once.
SHORT_LIST = 8

# Extra lists for each set, and 64-bit words in its sketch.
MEETINGS = 5
SKETCH_WORDS = 16
# Leaders that a long list may have; members far from all of them wait for the last step.
LEADERS = 4

SUMMARY_SCHEMA = "doc_id long, doc long, n_shingles long, class long, sketch array<long>, part int, counts array<int>"
# A negative size marks the extra lists.
POSTING = {"key": "long", "class": "long", "size": "int", "bits": "long"}
CANDIDATE_SCHEMA = "key long, a long, b long, size int"


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Words(column, fold_case=True)
    count = np.diff(words.bounds)
    rolling = RollingHash(words.hashes)
    starts = np.arange(len(words.starts))
    hashes = rolling.of(starts, np.minimum(starts + SHINGLE_WORDS, len(starts)))
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    hashes[words.bounds[short]] = rolling.of(words.bounds[short], words.bounds[short + 1])
    for first, some in zip(words.bounds[:-1].tolist(), count.tolist()):
        found = np.sort(hashes[first:first + max(min(some, 1), some - SHINGLE_WORDS + 1)])
        yield found[group_starts(found)] if some else found


def linked(shared: int, a: int, b: int) -> bool:
    return 100 * shared >= PERCENT * (a + b - shared)


def least_shared(size: int) -> int:
    """Shingles that a set shares with any partner that is no larger."""
    return ceil(PERCENT * size / 100)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity of the shingles in each of many cells; sets differ by at least as many shingles as bits."""
    cells = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def meeting_keys(shingles: np.ndarray) -> np.ndarray:
    """The least shingle under each of several hashes; similar sets share most of them."""
    return np.array([mix(shingles ^ np.uint64(i * 0x9E3779B97F4A7C15 % (1 << 64))).min() for i in range(1, MEETINGS + 1)], np.uint64)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and class of each set, then the shingle counts of the whole task."""
    counts = np.zeros(COUNTERS, np.int64)
    names = ["doc_id", "doc", "n_shingles", "class", "sketch", "part", "counts"]
    for batch in batches:
        for piece in slices(batch):
            sets = list(shingle_sets(piece.column("text")))
            counts += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
            kind = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            size = np.array([len(s) for s in sets], np.int64)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("doc"), pa.array(size), pa.array(kind),
                 pa.array([sketch(s) for s in sets], pa.list_(pa.int64())),
                 pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.list_(pa.int32()))], names)
    blocks = np.minimum(counts, 2**31 - 1).astype(np.int32).reshape(COUNTER_BLOCKS, -1)
    empty = pa.nulls(COUNTER_BLOCKS, pa.int64())
    yield pa.RecordBatch.from_arrays([empty, empty, empty, empty, pa.nulls(COUNTER_BLOCKS, pa.list_(pa.int64())), pa.array(range(COUNTER_BLOCKS), pa.int32()),
                                      pa.array(list(blocks), pa.list_(pa.int32()))], names)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
            total[part] = total.get(part, 0) + counts.values.to_numpy().astype(np.float64)
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([counts.tobytes() for counts in total.values()], pa.binary())], ["part", "counts"])


def subsets_of(size: int) -> int:
    """How many subsets a set enumerates, over all sizes that a larger partner can have."""
    return sum(comb(size, least_shared(larger)) for larger in range(size, 100 * size // PERCENT + 1))


def boundary(counts: np.ndarray) -> int:
    """The largest size at which subsets cost no more than the lists of a set's rarest shingles.

    One record to shuffle costs as much as RECORD_COST members of a list to
    look through. Lists count with a length that a tenth of all shingle
    occurrences exceed, less what chance puts into every counter.
    """
    total = counts.sum()
    length = 0.0
    if total:
        ordered = np.sort(counts)
        length = max(0.0, ordered[np.searchsorted(np.cumsum(ordered), 0.9 * total)] - total / len(counts))
    size = 1
    while subsets_of(size + 1) <= (size + 2 - least_shared(size + 1)) * (1 + length / RECORD_COST):
        size += 1
    return size


def candidate_keys(shingles: np.ndarray, rarity: np.ndarray, small: int) -> np.ndarray:
    """Keys of which any two linked sets share one; ``rarity`` ranks each counter, rare ones first."""
    size = len(shingles)
    keys = []
    if size <= small:
        marks = mix(shingles).tolist()
        for larger in range(size, min(small, 100 * size // PERCENT) + 1):
            sums = [sum(chosen) + larger for chosen in combinations(marks, least_shared(larger))]
            keys.append(mix(np.array([s % (1 << 64) for s in sums], np.uint64)))
    if 100 * size // PERCENT > small:
        count = size - least_shared(size) + 1
        rank = (rarity[(shingles % np.uint64(COUNTERS)).astype(np.int64)] << np.uint64(48)) | (shingles >> np.uint64(16))
        keys.append(shingles[np.argpartition(rank, count - 1)[:count]] if count < size else shingles)
    return np.concatenate(keys)


def _post(rarity, small: int, parts: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                found = {}
                for shingles in shingle_sets(piece.column("text")):
                    if len(shingles) and (kind := int(mix(shingles).sum(dtype=np.uint64))) not in found:
                        found[kind] = (candidate_keys(shingles, rarity.value, small), len(shingles), meeting_keys(shingles),
                                       np.bitwise_xor.reduce(sketch(shingles)))
                if found:
                    keys = [k for k, _, _, _ in found.values()]
                    each = np.concatenate((np.repeat(np.arange(len(keys)), [len(k) for k in keys]), np.repeat(np.arange(len(keys)), MEETINGS)))
                    kinds, sizes = np.array(list(found), np.uint64).view(np.int64), np.array([n for _, n, _, _ in found.values()])
                    bits = np.array([b for _, _, _, b in found.values()], np.int64)
                    key = np.concatenate(keys + [m for _, _, m, _ in found.values()])
                    sign = np.where(np.arange(len(key)) < len(key) - MEETINGS * len(keys), 1, -1)
                    yield pack(key, parts, POSTING, {"key": key.view(np.int64), "class": kinds[each], "size": sizes[each] * sign, "bits": bits[each]})

    return work


def leaders(bits: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each member of a list the place of its leader, its own place if none is close enough.

    ``bits`` are sketches of one word. A leader is the member closest to the
    bits that most members share.
    """
    bits = bits.view(np.uint64)  # counting bits of a negative number would count those of its absolute value
    leader, rest = np.arange(len(bits)), np.arange(len(bits))
    for _ in range(LEADERS):
        if not len(rest):
            break
        votes = np.unpackbits(bits[rest].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        common = np.packbits(2 * votes > len(rest)).view(np.uint64)
        chosen = rest[np.argmin(np.bitwise_count(bits[rest] ^ common))]
        differing = np.bitwise_count(bits[rest] ^ bits[chosen]).astype(np.int64)
        near = (100 + PERCENT) * differing <= (100 - PERCENT) * (size[rest].astype(np.int64) + size[chosen])
        leader[rest[near]] = chosen
        rest = rest[~near]
    return leader


def _meet(records: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Pairs of short lists; of long ones each member with its leader, under the list's key."""
    extra = records["size"] < 0
    records["size"] = np.abs(records["size"])
    order = np.lexsort((records["class"], records["size"], extra, records["key"]))
    key, kind, size, bits = (records[name][order] for name in POSTING)
    extra = extra[order]
    new = group_starts(key, extra, kind)
    key, kind, size, bits, extra = key[new], kind[new], size[new], bits[new], extra[new]
    first = np.flatnonzero(group_starts(key, extra))
    length = np.diff(np.append(first, len(key)))
    place = np.arange(len(key)) - np.repeat(first, length)
    length = np.repeat(length, length)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, SHORT_LIST):
        later = np.flatnonzero((length <= SHORT_LIST) & (place >= step))
        later = later[100 * size[later - step] >= PERCENT * size[later].astype(np.int64)]
        a.append(kind[later - step])
        b.append(kind[later])
    pairs = np.unique(np.sort(np.stack((np.concatenate(a), np.concatenate(b))), axis=0), axis=1)
    long = np.flatnonzero(length > SHORT_LIST)
    leader = np.concatenate([np.zeros(0, np.int64)] + [
        kind[start + leaders(bits[start:start + count], size[start:start + count])]
        for start, count in zip(first.tolist(), length[first].tolist()) if count > SHORT_LIST])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.append(np.zeros(pairs.shape[1], np.int64), key[long])), pa.array(np.append(pairs[0], kind[long])),
         pa.array(np.append(pairs[1], leader)), pa.array(np.append(np.zeros(pairs.shape[1], np.int32), np.where(extra[long], 0, size[long]).astype(np.int32)))],
        ["key", "a", "b", "size"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch, "text_a"):
            hit = []
            for a, b in zip(shingle_sets(piece.column("text_a")), shingle_sets(piece.column("text_b"))):
                both = np.sort(np.concatenate((a, b)))
                hit.append(linked(int(np.count_nonzero(both[1:] == both[:-1])), len(a), len(b)))
            yield pa.RecordBatch.from_arrays([piece.column("src"), piece.column("dst")], ["src", "dst"]).filter(pa.array(hit, pa.bool_()))


def _differing(side_a: str, side_b: str) -> str:
    """The number of bits in which two sketches differ."""
    return " + ".join(f"bit_count(bits{i}_{side_a} ^ bits{i}_{side_b})" for i in range(SKETCH_WORDS))


def _possible(side_a: str, side_b: str) -> str:
    """Whether bit sketches leave a link possible; sides name columns size and bits0, bits1 and so on.

    Linked sets differ by at most (100 - PERCENT) / (100 + PERCENT) of their summed sizes.
    """
    sizes = f"size_{side_a}, size_{side_b}"
    return (f"100 * least({sizes}) >= {PERCENT} * greatest({sizes}) "
            f"and {100 + PERCENT} * ({_differing(side_a, side_b)}) <= {100 - PERCENT} * (size_{side_a} + size_{side_b})")


def _likely(keyed: DataFrame, samples: DataFrame) -> DataFrame:
    """The documents of ``samples`` and few others, picked out where they lie.

    Each sample sets one of 2^26 marks. They fit a table of at most 2^20 rows,
    so it can be sent to every executor at any scale. Beyond some fifty million
    samples most marks are set, and ever more other texts pass as well.
    """
    slot, mark = F.shiftrightunsigned("doc", 44), F.expr("shiftleft(1L, cast(doc & 63 as int))")
    marks = samples.groupBy(slot.alias("slot")).agg(F.bit_or(mark).alias("marks"))
    return keyed.select("doc", "text", slot.alias("slot"), mark.alias("mark")).join(F.broadcast(marks), "slot").where(
        F.col("marks").bitwiseAND(F.col("mark")) != 0).select("doc", "text")


def _links(pairs: DataFrame, keyed: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of classes (src, dst) whose texts are similar enough; hardly any other texts are moved."""
    ends = pairs.select(F.col("src").alias("class")).union(pairs.select("dst")).distinct()
    samples = stored(sets.join(ends, "class").groupBy("class").agg(F.min("doc").alias("doc")), "near-duplicate-samples")
    # Repeated rows merge before the join, which then needs no exchange of its own.
    texts = stored(_likely(keyed, samples).dropDuplicates(["doc"]).join(samples, "doc").select("class", "text"), "near-duplicate-texts")
    left = texts.select(F.col("class").alias("src"), F.col("text").alias("text_a"))
    right = texts.select(F.col("class").alias("dst"), F.col("text").alias("text_b"))
    compared = pairs.join(left, "src").join(right, "dst").select("src", "dst", "text_a", "text_b")
    return stored(compared.mapInArrow(_compare, "src long, dst long"), "near-duplicate-links")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Each document with the size of its shingle set and its component.

    ``docs`` has ``doc_id`` (a long) and ``text``; other columns are ignored.
    Returns doc_id, doc (a key of the row), n_shingles, component_id, the
    smallest doc_id that links lead to, its own included, and component, a key
    that no two components share.

    Words are separated by blanks; A to Z count as small letters. A text of
    fewer than five words is one shingle. Null and blank texts have none and
    link with nothing; their component is null. Rows may repeat, share an id or
    lack one; a component without any id has no component_id.
    """
    spark, parts = docs.sparkSession, partitions(docs)
    keyed = docs.select("doc_id", row_key().alias("doc"), "text")
    summary = stored(keyed.mapInArrow(_summarise, SUMMARY_SCHEMA), "shingle-sets")
    sums = summary.where("part is not null").select("part", "counts").repartitionById(COUNTER_BLOCKS, "part").mapInArrow(
        _add_counts, "part int, counts binary").collect()  # COUNTERS numbers at any scale, as bytes since objects take many times the memory
    counts = np.concatenate([np.frombuffer(r.counts) for r in sorted(sums, key=lambda r: r.part)]) if sums else np.zeros(COUNTERS)
    rarity = spark.sparkContext.broadcast((1024 * np.log2(1 + counts)).astype(np.uint64))
    postings = keyed.select("text").mapInArrow(_post(rarity, boundary(counts), parts), packed_schema(POSTING))
    met = stored(exchange(postings, parts, POSTING, _meet, CANDIDATE_SCHEMA), "near-duplicate-candidates")

    sets = summary.where("n_shingles > 0").select("doc_id", "doc", "class")
    sketches = summary.where("n_shingles > 0").dropDuplicates(["class"]).select(
        "class", F.col("n_shingles").alias("size"), *[F.col("sketch")[i].alias(f"bits{i}") for i in range(SKETCH_WORDS)])
    a, b = (sketches.select(*[F.col(c).alias(f"{c}_{side}") for c in sketches.columns]) for side in "ab")
    candidates = met.where("a != b").select(F.least("a", "b").alias("class_a"), F.greatest("a", "b").alias("class_b")).distinct()
    pairs = stored(candidates.join(a, "class_a").join(b, "class_b").where(_possible("a", "b")).select(
        F.col("class_a").alias("src"), F.col("class_b").alias("dst"), F.expr(_differing("a", "b")).alias("differing")), "near-duplicate-pairs")

    # Each class is compared with its closest partner first; most other pairs are then connected already.
    closest = pairs.groupBy("dst").agg(F.min(F.struct("differing", "src")).alias("best")).select("best.src", "dst")
    links = _links(stored(closest, "near-duplicate-closest"), keyed, sets)
    joined = connected_components(links.select(F.col("src").alias("id")).union(links.select("dst")), links)
    ends = pairs.select("src", "dst")
    for end in ("src", "dst"):
        ends = ends.join(joined.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component")), end, "left")
    loose = ends.where("coalesce(src_component, src) != coalesce(dst_component, dst)").select("src", "dst").join(closest, ["src", "dst"], "left_anti")
    joined = stored(with_more_edges(joined, _links(stored(loose, "near-duplicate-loose"), keyed, sets)), "near-duplicate-joined")

    # Long lists whose members are not all connected yet.
    lists = met.where("size > 0").select("key", F.col("a").alias("class"), "size").join(joined.withColumnRenamed("id", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    split = lists.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    lists = stored(lists.join(split, "key"), "near-duplicate-lists")
    if not lists.isEmpty():
        listed = lists.drop("size").join(sketches, "class")
        a, b = (listed.select("key", *[F.col(c).alias(f"{c}_{side}") for c in listed.columns if c != "key"]) for side in "ab")
        apart = a.join(b, (a["key"] == b["key"]) & F.expr(f"component_a != component_b and class_a < class_b and {_possible('a', 'b')}"))
        untried = apart.select(F.col("class_a").alias("src"), F.col("class_b").alias("dst")).distinct().join(pairs, ["src", "dst"], "left_anti")
        joined = with_more_edges(joined, _links(stored(untried, "near-duplicate-untried"), keyed, sets))
    found = sets.join(joined.withColumnRenamed("id", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = found.join(smallest, "component").select("doc", "component", "component_id").dropDuplicates(["doc"])
    return summary.where("part is null").join(grouped, "doc", "left").select(
        "doc_id", "doc", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "component")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id; all columns stay.

    A document without an id stays only where its whole component has none.
    Texts without words all stay.
    """
    groups = near_duplicate_groups(docs)
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc")
    kept = groups.where("n_shingles > 0").groupBy("component").agg(F.min(first).alias("kept")).select(F.col("kept.doc").alias("_doc"))
    keyed = docs.withColumn("_row", row_key())
    worded = keyed.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).join(kept, F.col("_row") == F.col("_doc"), "left_semi").dropDuplicates(["_row"])
    blank = keyed.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return worded.unionByName(blank).select(*docs.columns)


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_groups(read_table(spark, base, "documents")).drop("doc", "component")
