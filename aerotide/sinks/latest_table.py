"""A keyed table of latest readings, updated in place.

One row per reading (city, event_time, metric), partitioned by the reading's
event day. An upsert reduces the incoming rows to one candidate per reading,
reads only the day partitions it touches, keeps per reading the row with the
greatest (ingested_at, value), preferring the row already in the table on a
full tie, and rewrites just those partitions. Upserting the same rows twice
leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.session import ensure_checkpoint_dir, materialize

SCHEMA = ("city string, event_time timestamp, metric string, value float, unit string, ingested_at timestamp, "
          "source_table string, _day date")
COLUMNS = ("city", "event_time", "metric", "value", "unit", "ingested_at", "source_table")


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _candidates(rows: DataFrame, held: int) -> DataFrame:
    return rows.select(
        F.to_date("event_time").alias("_day"), "city", "event_time", "metric",
        F.struct("ingested_at", "value", F.lit(held).alias("held"), "unit", "source_table").alias("_c"),
    )


def upsert(spark: SparkSession, path: str, incoming: DataFrame, source_table: str) -> None:
    """Merge ``incoming`` rows (serving form) into the table at ``path``."""
    new = _candidates(incoming.withColumn("source_table", F.lit(source_table)), held=0)
    key = ("_day", "city", "event_time", "metric")
    if _exists(spark, path):
        # Only the event days the incoming rows touch are read and rewritten.
        days = [r[0] for r in incoming.select(F.to_date("event_time").alias("_day")).distinct().collect()]
        if not days:
            return
        current = spark.read.schema(SCHEMA).parquet(path).where(F.col("_day").isin(days))
        new = new.unionByName(_candidates(current, held=1))
        ensure_checkpoint_dir(spark)
    # Range-partitioning on (day, city) both satisfies the grouping and hands
    # each writer a contiguous slice of days, so a day lands in few files.
    merged = new.repartitionByRange("_day", "city").groupBy(*key).agg(F.max("_c").alias("_c")).select(
        "city", "event_time", "metric", F.col("_c.value").alias("value"), F.col("_c.unit").alias("unit"),
        F.col("_c.ingested_at").alias("ingested_at"), F.col("_c.source_table").alias("source_table"), "_day",
    )
    if _exists(spark, path):
        # The merge reads the partitions it replaces; cut that lineage first.
        merged = materialize(merged)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_day").parquet(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path).select(*COLUMNS)
