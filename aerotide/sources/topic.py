"""Read a keyed topic as a stream or as a batch.

Where a broker is reachable, the topic is read with Spark's ``kafka`` source.
Offline, a topic log is a folder of Parquet files with the broker's columns
(``topic, partition, offset, key, value, timestamp``); a file stream over it
gives the same streaming DataFrame, with progress kept in the checkpoint.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.session import configure
from aerotide.sinks.topic_log import TOPIC_LOG_SCHEMA


def topic_stream(
    spark: SparkSession,
    path: str,
    topics: tuple[str, ...],
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Messages of ``topics`` from the earliest offset, as a streaming DataFrame.

    ``path`` is the log's folder or a pattern, see :func:`table_pattern`. With
    ``fmt="kafka"``, ``options`` carry the broker settings and ``path`` is
    unused.
    """
    configure(spark)
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", ",".join(topics))
                  .option("startingOffsets", "earliest").options(**(options or {})))
        return reader.load().select(
            "topic", "partition", "offset", "key", "value", "timestamp"
        )
    reader = spark.readStream.schema(TOPIC_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).where(F.col("topic").isin(*topics))


def table_pattern(table: str) -> str:
    """A path pattern that matches only ``table``, whether it is one file or a folder of files.

    A file stream takes plain paths for folders; a pattern may match either.
    """
    escaped = re.sub(r"([\\*?\[\]{}])", r"\\\1", table.rstrip("/"))
    return f"{escaped[:-1]}[{escaped[-1]}]"
