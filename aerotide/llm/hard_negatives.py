"""Hard negatives for contrastive training, found exactly.

For an anchor and one of its nearest vectors of the same label (a positive), a
hard negative has another label and scores nearly as high, but not higher. The
vectors are dealt into portions, each with a cover tree; anchors meet every
portion in blocks, first for their positives, then with a window of scores for
each positive. So a task holds one portion and one block, whatever the number
of vectors, and only the best few of each portion travel on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotide.llm import cover_tree
from aerotide.llm.storage import stored
from aerotide.sources.tables import read_table

STEPS_PER_UNIT = 256
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80  # of the positive's score
PORTION = 1 << 14  # vectors in a tree, about
ANCHOR_BLOCK = 1 << 13  # anchors that one task takes, about
FOUND_SCHEMA = "anchor_id long, high long, found_id long, score long"


def whole_numbers(embedding: Column, steps: int = STEPS_PER_UNIT) -> Column:
    """The vector in whole steps; null where it is null or holds an entry that is null or not finite."""
    sound = F.forall(embedding, lambda c: F.coalesce((F.abs(c) < float("inf")) & ~F.isnan(c), F.lit(False)))
    return F.when(sound, F.transform(embedding, lambda c: F.floor(c.cast("double") * steps)))


def _block(key: str, rows: int, size: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(max(1, -(-rows // size)))).cast("int")


def best_scores(anchors: DataFrame, portions: DataFrame, blocks: int, number: int, count: int, same_label: bool) -> DataFrame:
    """Per anchor and upper limit in its ``highs``, the ``count`` best vectors of the same or of other labels.

    ``anchors`` has vec_id, label, vector, highs and block; ``portions`` has
    found_id, found_label, found (the vector) and portion (``number`` of them). Scores reach from
    LEAST_PERCENT of the limit up to it; a null limit sets no bounds. An
    anchor isn't compared with itself.
    """

    def work(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema([(name, pa.int64()) for name in ("anchor_id", "high", "found_id", "score")])
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()

        def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
            return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)

        highs = left["highs"].combine_chunks()
        owner = np.repeat(np.arange(left.num_rows), np.diff(highs.offsets.to_numpy()))
        limit = highs.flatten()
        bounded = limit.is_valid().to_numpy(zero_copy_only=False)
        high = limit.fill_null(0).to_numpy()
        # The smallest whole score of at least that share.
        low = -((-LEAST_PERCENT * high) // 100)
        anchor_id, anchor_label = left["vec_id"].to_numpy()[owner], left["label"].to_numpy()[owner]
        found_id, found_label = right["found_id"].to_numpy(), right["found_label"].to_numpy()

        def allowed(asked: np.ndarray, places: np.ndarray) -> np.ndarray:
            equal = anchor_label[asked, None] == found_label[places]
            return equal & (anchor_id[asked, None] != found_id[places]) if same_label else ~equal

        asked, place, score = cover_tree.search(
            cover_tree.build(matrix(right["found"])), matrix(left["vector"])[owner], np.where(bounded, low, -np.inf), np.where(bounded, high, np.inf),
            count, found_id, allowed)
        return pa.Table.from_arrays([pa.array(anchor_id[asked]), pa.array(high[asked], mask=~bounded[asked]),
                                     pa.array(found_id[place]), pa.array(score)], schema=schema)

    # Each anchor meets every portion once, and each portion every block of anchors.
    left = anchors.withColumn("portion", F.explode(F.sequence(F.lit(0), F.lit(number - 1))))
    right = portions.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = left.groupBy("portion", "block").cogroup(right.groupBy("portion", "block")).applyInArrow(work, FOUND_SCHEMA)
    best = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, anchors: Column) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and vector (whole numbers); ``anchors`` marks
    the rows to mine for. Rows that lack any of the three take no part, nor do
    those with another vector length than most. Rows that share an id count as
    one, that with the smallest label and vector. Equal scores stand in order
    of ids. Scores are exact up to 2 ** 53.
    """
    spark = vectors.sparkSession
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    sound = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "vector").dropna().where(F.size("vector") > 0)
    single = sound.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector")
    single = stored(single.withColumn("anchor", F.coalesce(anchors, F.lit(False))), "vectors")
    lengths = single.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"))
    usual = lengths.orderBy(F.desc("rows"), "length").first()
    if usual is None:
        return spark.createDataFrame([], schema)
    single = single.where(F.size("vector") == usual.length)
    number, blocks = -(-usual.rows // PORTION), max(1, -(-usual.anchors // ANCHOR_BLOCK))
    portions = single.select(F.col("vec_id").alias("found_id"), F.col("label").alias("found_label"), F.col("vector").alias("found"), _block("vec_id", usual.rows, PORTION).alias("portion"))
    asked = single.where("anchor").select("vec_id", "label", "vector", _block("vec_id", usual.anchors, ANCHOR_BLOCK).alias("block"))
    unbounded = asked.withColumn("highs", F.array(F.lit(None).cast("long")))
    positives = stored(best_scores(unbounded, portions, blocks, number, POSITIVES, True).select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Positives with equal scores share a window.
    highs = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("highs"))
    negatives = best_scores(asked.join(highs, "vec_id"), portions, blocks, number, NEGATIVES, False)
    return positives.join(negatives.withColumnRenamed("high", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, against all of them.

    Every seventh row counts with the next label, so that some neighbours differ in label.
    """
    rows = read_table(spark, base, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.select("vec_id", label.alias("label"), whole_numbers(F.col("embedding")).alias("vector"))
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
