"""A keyed topic log kept as Parquet files.

The log has the columns a topic reader returns: ``topic, partition, offset,
key, value, timestamp``. Where a broker is available, :func:`publish` writes
the same ``key``/``value`` columns with Spark's ``kafka`` format instead and
the broker assigns partitions and offsets.

For the file log, a message's partition is a hash of its key (so one city
stays in one partition, in order), and offsets are unique and increasing per
partition: each append starts above the largest offset already in the log
and adds ``monotonically_increasing_id()``, which is computed per task with no
shuffle or global numbering. Offsets may skip values, as they may in a real
log. The next free offset of each topic is kept in a small table inside the
log folder (``_offsets``, which readers of the log skip), so an append never
scans the log itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_LOG_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"

OFFSETS_SCHEMA = "topic string, next_offset bigint"

DEFAULT_PARTITIONS = 4


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The whole log as a batch DataFrame (empty when nothing was written yet)."""
    if not _exists(spark, path):
        return spark.createDataFrame([], TOPIC_LOG_SCHEMA)
    return spark.read.schema(TOPIC_LOG_SCHEMA).parquet(path)


def publish(
    spark: SparkSession,
    messages: DataFrame,
    topic: str,
    path: str,
    partitions: int = DEFAULT_PARTITIONS,
    fmt: str = "parquet",
    options: dict | None = None,
) -> None:
    """Append keyed messages (``key``, ``value`` binary) to ``topic``.

    Returns once the write job has succeeded, i.e. every message is stored.
    With ``fmt="kafka"`` the messages go to a broker (``options`` carry
    ``kafka.bootstrap.servers``); that path needs the Kafka connector.
    """
    if fmt == "kafka":
        (messages.select("key", "value").withColumn("topic", F.lit(topic))
         .write.format("kafka").options(**(options or {})).save())
        return
    marks = f"{path.rstrip('/')}/_offsets"
    base = 0
    if _exists(spark, marks):
        found = (spark.read.schema(OFFSETS_SCHEMA).parquet(marks).where(F.col("topic") == topic)
                 .agg(F.max("next_offset")).collect()[0][0])
        base = found or 0
    # An append that stopped before it stored its mark has used offsets from here on.
    unmarked = read_log(spark, path).where((F.col("topic") == topic) & (F.col("offset") >= F.lit(base))).agg(F.max("offset")).first()[0]
    base = base if unmarked is None else int(unmarked) + 1
    out = messages.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.hash("key"), F.lit(partitions)).cast("int").alias("partition"),
        (F.lit(base) + F.monotonically_increasing_id()).cast("bigint").alias("offset"),
        "key", "value",
        F.current_timestamp().alias("timestamp"),
    )
    out.write.mode("append").parquet(path)
    # The next append starts above everything written now; read back the
    # largest offset of the files just written (one row, from this append).
    written = spark.read.schema(TOPIC_LOG_SCHEMA).parquet(path).where(
        (F.col("topic") == topic) & (F.col("offset") >= F.lit(base))).agg(F.max("offset")).collect()[0][0]
    if written is not None:
        spark.createDataFrame([(topic, int(written) + 1)], OFFSETS_SCHEMA).write.mode("append").parquet(marks)
