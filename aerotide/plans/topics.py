"""Queries over the topic log and the producers' run manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.operators import messages as msg
from aerotide.sources.tables import read_table
from aerotide.specs import feed_specs, topic_pipelines


def decode_topic_messages_of(topic_log: DataFrame) -> DataFrame:
    """Every well-formed message of the feed topics as a typed wire record."""
    return msg.decode(topic_log)


def decode_topic_messages(spark: SparkSession, base: str) -> DataFrame:
    return decode_topic_messages_of(read_table(spark, base, "topic_messages"))


def message_quarantine_of(topic_log: DataFrame) -> DataFrame:
    """Every rejected message of the feed topics with its one reason."""
    return msg.quarantine(topic_log)


def message_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return message_quarantine_of(read_table(spark, base, "topic_messages"))


def run_replay_of(topic_log: DataFrame, topic: str, run_id: str) -> DataFrame:
    """Every decodable message of ``topic`` from run ``run_id``, at each offset it was delivered."""
    decoded = msg.decode(topic_log.where(F.col("topic") == topic), topics=(topic,))
    return decoded.where(F.col("run_id") == run_id).select(
        "partition", "offset", "event_time", "city", "metric", "value", "unit", "ingested_at", "run_id"
    )


# Run replayed by default: the latest scheduled hourly-weather run in the
# bundled topic log.
REPLAY_PIPELINE = "hourly_weather_pipeline"
REPLAY_RUN_ID = "scheduled__2026-01-30T00:00:00+00:00"


def run_replay(spark: SparkSession, base: str, pipeline: str = REPLAY_PIPELINE,
               run_id: str = REPLAY_RUN_ID) -> DataFrame:
    spec = feed_specs(read_table(spark, base, "feed_metrics")).require(pipeline)
    return run_replay_of(read_table(spark, base, "topic_messages"), spec.topic, run_id)


def run_counts_of(decoded: DataFrame, topic_map: DataFrame) -> DataFrame:
    """Decoded messages per (pipeline, run_id, shard) with the last offset seen."""
    return (
        decoded.join(F.broadcast(topic_map), "topic")
        .groupBy("pipeline", "run_id", F.col("partition").alias("shard"))
        .agg(F.count(F.lit(1)).alias("message_count"), F.max("offset").alias("last_offset"))
    )


def run_reconciliation_of(manifest: DataFrame, topic_log: DataFrame, feed_metrics: DataFrame) -> DataFrame:
    """Producer-reported counts against decodable messages, per run shard.

    The topic-to-pipeline map has one row per feed, so it is broadcast; the
    counts are a partial aggregate; the final full join is on the few run
    shards, not on messages.
    """
    loaded = run_counts_of(msg.decode(topic_log), topic_pipelines(feed_metrics)).select(
        "pipeline", "run_id", "shard", F.col("message_count").alias("loaded_count")
    )
    expected = manifest.groupBy("pipeline", "run_id", F.col("shard").cast("int").alias("shard")).agg(
        F.max("expected_count").alias("expected_count")
    )
    both = expected.join(loaded, ["pipeline", "run_id", "shard"], "full")
    loaded_count = F.coalesce(F.col("loaded_count"), F.lit(0)).cast("bigint")
    exp = F.col("expected_count")
    status = (
        F.when(exp.isNull(), "unreported")
        .when((exp == 0) & (loaded_count == 0), "empty")
        .when(exp == loaded_count, "complete")
        .when(loaded_count < exp, "short")
        .otherwise("over")
    )
    return both.select("pipeline", "run_id", "shard", exp.cast("bigint").alias("expected_count"),
                       loaded_count.alias("loaded_count"), status.alias("status"))


def run_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return run_reconciliation_of(
        read_table(spark, base, "run_manifest"),
        read_table(spark, base, "topic_messages"),
        read_table(spark, base, "feed_metrics"),
    )
