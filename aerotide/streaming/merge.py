"""Streaming aggregates kept as a keyed result table.

Each micro-batch is reduced to partial aggregates per key (sums, counts,
maxima or latest-version structs, which all combine associatively), and
merged into a result table partitioned by one of the key columns. Only the
partitions that the batch touches are read, combined with the batch's
partials, and rewritten (dynamic partition overwrite).

Every row of a rewritten partition carries the id of the batch that wrote
it. A partition whose rows already carry this batch's id (or a later one)
has absorbed the batch, so a batch re-run after a failure is not counted
twice. The streaming engine itself keeps no aggregation state, so nothing
grows in the state store; late records of any age update their group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.session import ensure_checkpoint_dir, materialize

COMBINE = {"sum": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class MergedAggregate:
    """How a batch is reduced and how partials combine.

    ``partials`` maps a column name to ``(expression over a batch row, how)``
    where ``how`` is ``sum``, ``max`` or ``min``. ``finish`` turns the stored
    partials into the result columns.
    """

    keys: tuple[str, ...]
    partition: str
    partials: dict[str, tuple[Column, str]]
    finish: Callable[[DataFrame], DataFrame]


def _reduce(df: DataFrame, spec: MergedAggregate, exprs: bool) -> DataFrame:
    aggs = []
    for name, (expr, how) in spec.partials.items():
        source = expr if exprs else F.col(name)
        aggs.append(COMBINE[how](source).alias(name))
    return df.groupBy(*spec.keys).agg(*aggs)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, path: str, spec: MergedAggregate) -> None:
    """Fold one micro-batch into the result table at ``path``."""
    ensure_checkpoint_dir(spark)
    partial = materialize(_reduce(batch, spec, exprs=True).withColumn("_batch", F.lit(batch_id).cast("bigint")))
    touched = [r[0] for r in partial.select(spec.partition).distinct().collect()]
    if not touched:
        return
    stored = _read(spark, path, partial.schema)
    if stored is not None:
        stored = stored.where(F.col(spec.partition).isin(touched))
        done = {r[0] for r in stored.groupBy(spec.partition).agg(F.max("_batch")).where(
            F.col("max(_batch)") >= batch_id).select(spec.partition).collect()}
        if done:
            partial = partial.where(~F.col(spec.partition).isin(list(done)))
        both = stored.drop("_batch").unionByName(partial.drop("_batch"))
        # Range-partitioning on the partition column keeps each stored
        # partition in few writers (and satisfies the grouping).
        combined = _reduce(both.repartitionByRange(spec.partition, *[k for k in spec.keys if k != spec.partition][:1]),
                           spec, exprs=False)
    else:
        combined = partial.drop("_batch")
    out = materialize(combined.withColumn("_batch", F.lit(batch_id).cast("bigint")))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(spec.partition).parquet(path))


def _read(spark: SparkSession, path: str, schema) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return None
    return spark.read.schema(schema).parquet(path)


def read_result(spark: SparkSession, path: str, spec: MergedAggregate, schema) -> DataFrame:
    stored = _read(spark, path, schema)
    if stored is None:
        stored = spark.createDataFrame([], schema)
    return spec.finish(stored.drop("_batch"))


def run_merged(spark: SparkSession, source: DataFrame, prepare: Callable[[DataFrame], DataFrame],
               spec: MergedAggregate, path: str, checkpoint: str) -> None:
    """Drain ``source`` into the result table at ``path`` (``availableNow`` trigger)."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, prepare(batch), batch_id, path, spec)

    query = (source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def partial_schema(spark: SparkSession, sample: DataFrame, spec: MergedAggregate):
    """Schema of the stored partials (keys, partials and batch id)."""
    return _reduce(sample.limit(0), spec, exprs=True).withColumn("_batch", F.lit(0).cast("bigint")).schema
