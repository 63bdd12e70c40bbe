"""Placement of documents on shards by a weighted hash tree.

The shards form a tree of regions, racks and shards. A document draws an
exponential waiting time for every region from a hash of its id, faster the
heavier the region is, and goes to the first; there it draws for the racks in
the same way, and then for the shards. A subtree weighs as much as its shards
together, so each gets documents in proportion to its weight.

Where weights change, only documents of the subtrees concerned move: a shift of
weight between the shards of one rack moves nothing out of that rack, and a new
region takes documents from the others without any move between those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotide.sources.tables import read_table

# region -> rack -> shard -> weight
Tree = dict[int, dict[int, dict[int, float]]]

SHARDS = 24
ROW_OVERHEAD_BYTES = 8
# A shard's rows are numbered in so many blocks, so that no task sorts a whole shard.
BLOCKS = 256


def even_tree(shards: int, per_rack: int = 2, racks: int = 4) -> Tree:
    """``shards`` shards of weight 1, filled rack by rack and region by region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(rack // racks, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def _least(columns: list[Column]) -> Column:
    return columns[0] if len(columns) == 1 else F.least(*columns)


def placed(key: Column, tree: Tree) -> Column:
    """A struct of region, rack and shard for ``key``.

    Subtrees of weight 0 get nothing; a tree without weight is an error.
    """

    def first(level: str, nodes: dict[int, tuple[float, dict[str, Column]]]) -> dict[str, Column] | None:
        """The node with the shortest waiting time, with what was drawn below it."""
        waiting = []
        for node, (weight, below) in nodes.items():
            if weight > 0:
                # The upper 53 bits of the hash, as a number strictly between 0 and 1.
                chance = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(node)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
                waiting.append(F.struct((-F.log(chance) / F.lit(float(weight))).alias("time"), F.lit(node).alias(level),
                                        *[drawn.alias(name) for name, drawn in below.items()]))
        names = [level, *next((below for weight, below in nodes.values() if weight > 0), {})]
        return {name: _least(waiting)[name] for name in names} if waiting else None

    regions = {}
    for region, racks in tree.items():
        inside = {rack: (sum(shards.values()), first("shard", {s: (w, {}) for s, w in shards.items()}) or {}) for rack, shards in racks.items()}
        regions[region] = (sum(weight for weight, _ in inside.values()), first("rack", inside) or {})
    drawn = first("region", regions)
    if drawn is None:
        raise ValueError("no shard has a weight above 0")
    return F.struct(*[drawn[name].alias(name) for name in ("region", "rack", "shard")])


def numbering_block() -> Column:
    """The block of a row; the text takes part, so rows that share an id or lack one spread over all blocks."""
    return F.pmod(F.xxhash64("doc_id", "text", F.lit(-1)), F.lit(BLOCKS))


def place_documents(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Each document's shard in ``tree``, its slot there, and its shard in ``grown``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    doc_id, size (UTF-8 bytes plus 8), text_crc32, region, rack, shard, slot
    (0, 1, 2 ... within the shard) and grown_shard (null without ``grown``).

    The id alone decides, so rows that share an id, or lack one, share a
    shard; they get different slots. A null text has no bytes.
    """
    block = numbering_block()
    spots = placed(F.col("doc_id"), tree)
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", (F.octet_length(body) + ROW_OVERHEAD_BYTES).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        spots.alias("spot"), (placed(F.col("doc_id"), grown)["shard"] if grown else F.lit(None).cast("int")).alias("grown_shard"),
        block.alias("block"))
    counts = docs.select(spots["shard"].alias("shard"), block.alias("block")).groupBy("shard", "block").count()
    # At most BLOCKS rows for each shard, whatever the number of documents.
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    numbered = rows.select("*", "spot.region", "spot.rack", "spot.shard").withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(firsts), ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "region", "rack", "shard", (F.col("first") + F.col("place")).alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents on 24 even shards, and where each would be with a 25th."""
    found = place_documents(read_table(spark, base, "documents"), even_tree(SHARDS), even_tree(SHARDS + 1))
    return found.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard", "region", "rack")
