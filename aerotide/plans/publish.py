"""Publish jobs: landed responses to keyed messages on a feed's topic.

For one feed: the accepted payloads are flattened into wire records, each
record becomes one message (key = city, value = JSON record) appended to the
feed's topic, rejected payloads go to the quarantine table with their
reason, and the number of messages produced per run and topic partition is
appended to the run manifest. Counts are reported only after the message
write has succeeded.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.operators import flatten, messages
from aerotide.operators.requests import request_table as build_requests
from aerotide.session import new_work_dir
from aerotide.sinks import tables, topic_log
from aerotide.sources import http
from aerotide.sources.tables import read_table
from aerotide.specs import FeedSpec, feed_specs

# Columns and types of a wire record, as published.
WIRE_TYPES = (
    ("event_time", "string"), ("city", "string"), ("latitude", "double"), ("longitude", "double"),
    ("domain", "string"), ("metric", "string"), ("value", "double"), ("unit", "string"), ("source", "string"),
    ("ingested_at", "string"), ("run_id", "string"),
)

MANIFEST_SCHEMA = "pipeline string, run_id string, shard int, expected_count bigint, produced_at timestamp"


@dataclass(frozen=True)
class PublishTargets:
    """Where a publish job writes: the topic log, the payload quarantine and the run manifest."""

    topic_log: str
    quarantine: str
    manifest: str

    @staticmethod
    def under(root: str) -> "PublishTargets":
        return PublishTargets(f"{root}/topic_log", f"{root}/payload_quarantine", f"{root}/run_manifest")


Parser = Callable[[DataFrame, FeedSpec], DataFrame]


def checked_records(records: DataFrame) -> DataFrame:
    """Records from a custom parser, checked against the wire record's columns and types."""
    expected = dict(WIRE_TYPES)
    actual = dict(records.dtypes)
    missing = [c for c in expected if c not in actual]
    wrong = [c for c in expected if c in actual and actual[c] != expected[c]]
    if missing or wrong:
        raise ValueError(f"parser output lacks {missing} or has wrong types for {wrong}; expected {expected}")
    return records


def publish_feed(spark: SparkSession, payloads: DataFrame, spec: FeedSpec, targets: PublishTargets,
                 partitions: int = topic_log.DEFAULT_PARTITIONS, parser: Parser | None = None,
                 fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Publish one feed's landed responses; returns produced counts per (pipeline, run_id).

    ``fmt`` and ``options`` choose a broker instead of the file log, see
    :func:`aerotide.sinks.topic_log.publish`.

    ``parser`` replaces the spec-driven flattening for a feed whose responses
    have another shape: a function of (accepted payloads, spec) returning
    wire records (with ``payload_id`` optional), checked before publishing.
    """
    # Parsing costs far more than moving the bodies, and landed files may have few row groups, each read by one task.
    # Ranges of payloads keep a city's messages in the order of their payloads.
    own = payloads.where(F.col("pipeline") == spec.pipeline).repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "payload_id").sortWithinPartitions("payload_id")
    # The bodies are parsed once, for the rejects, the records and the list of runs.
    parsed = flatten.parse(own, spec)
    parsed = (parsed if parser else parsed.drop("body")).persist(StorageLevel.MEMORY_AND_DISK)
    rejected, accepted = parsed.where("reason is not null"), parsed.where("reason is null")
    if parser is None:
        records = flatten.parsed_records(parsed, spec, with_index=False)
    else:
        records = checked_records(parser(accepted.select(*payloads.columns), spec))
    encoded = messages.encode(records.withColumn("_run_id", F.col("run_id"))).withColumn(
        "partition", F.pmod(F.hash("key"), F.lit(partitions)).cast("int")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables.append(rejected.select("payload_id", "pipeline", "run_id", "reason"), targets.quarantine)
        topic_log.publish(spark, encoded.select("key", "value"), spec.topic, targets.topic_log, partitions, fmt, options)
        per_shard = encoded.groupBy(F.col("_run_id").alias("run_id"), F.col("partition").alias("shard")).agg(
            F.count(F.lit(1)).alias("expected_count")
        )
        # A run whose accepted payloads hold no records still reports, with 0.
        silent = accepted.select("run_id").distinct().join(per_shard.select("run_id").distinct(), "run_id", "left_anti").select(
            "run_id", F.lit(0).cast("int").alias("shard"), F.lit(0).cast("bigint").alias("expected_count")
        )
        manifest = per_shard.unionByName(silent).select(
            F.lit(spec.pipeline).alias("pipeline"), "run_id", F.col("shard").cast("int"),
            F.col("expected_count").cast("bigint"), F.current_timestamp().alias("produced_at"),
        )
        tables.append(manifest, targets.manifest)
    finally:
        encoded.unpersist()
        parsed.unpersist()
    return produced_counts(spark, targets, spec.pipeline)


def produced_counts(spark: SparkSession, targets: PublishTargets, pipeline: str) -> DataFrame:
    """Produced count per run, read back from the manifest the job appended."""
    return (
        spark.read.schema(MANIFEST_SCHEMA).parquet(targets.manifest)
        .where(F.col("pipeline") == pipeline)
        .groupBy("pipeline", "run_id")
        .agg(F.sum("expected_count").cast("bigint").alias("produced_count"))
    )


def publish_any_feed(spark: SparkSession, base: str, pipeline: str = "hourly_weather_pipeline",
                     targets: PublishTargets | None = None, parser: Parser | None = None) -> DataFrame:
    """Publish the landed responses of any feed described by its spec rows.

    An unknown pipeline name raises :class:`aerotide.specs.UnknownFeed`.
    Without ``targets``, the job writes under a fresh folder in the session's
    shared folder.
    """
    spec = feed_specs(read_table(spark, base, "feed_metrics")).require(pipeline)
    targets = targets or PublishTargets.under(new_work_dir(spark, f"publish-{spec.lake_suffix}"))
    return publish_feed(spark, read_table(spark, base, "payloads"), spec, targets, parser=parser)


def publish_hourly_weather(spark: SparkSession, base: str) -> DataFrame:
    """Publish hourly-weather records as keyed messages; produced count per run."""
    return publish_any_feed(spark, base, "hourly_weather_pipeline")


def publish_air_quality(spark: SparkSession, base: str) -> DataFrame:
    """Publish air-quality records as keyed messages; produced count per run."""
    return publish_any_feed(spark, base, "air_quality_pipeline")


def publish_current_weather(spark: SparkSession, base: str) -> DataFrame:
    """Publish current-weather snapshot records as keyed messages; produced count per run."""
    return publish_any_feed(spark, base, "current_weather_pipeline")


def request_table(spark: SparkSession, base: str, endpoints: dict[str, str] | None = None) -> DataFrame:
    """One request per active location and feed, with the parameters the spec fixes."""
    return build_requests(read_table(spark, base, "locations"),
                          feed_specs(read_table(spark, base, "feed_metrics")), endpoints)


def fetch_payloads_with(spark: SparkSession, base: str, run_id: str, transport=None,
                        concurrency: int = 8, landed: str | None = None) -> DataFrame:
    """Fetch every request of the registry's active locations and land the raw responses.

    The landed table is appended under ``landed`` (by default a fresh folder in
    the shared folder) and read back, so nothing downstream calls the API again.
    """
    locations = read_table(spark, base, "locations")
    requests = build_requests(locations, feed_specs(read_table(spark, base, "feed_metrics"))).join(
        locations.select("location_id", "city"), "location_id")
    landed = landed or f"{new_work_dir(spark, 'landed')}/payloads"
    tables.append(http.fetch(requests, run_id, transport, concurrency), landed)
    return spark.read.schema(http.LANDED_SCHEMA).parquet(landed)


REQUEST_TABLE_SQL = """
WITH f AS (
  SELECT pipeline, any_value(block) AS block, any_value(domain) AS domain,
    string_agg(api_field, ',' ORDER BY list_position(
      ['temperature_2m', 'relative_humidity_2m', 'wind_speed_10m', 'precipitation', 'surface_pressure',
       'pm2_5', 'pm10', 'ozone', 'nitrogen_dioxide', 'sulphur_dioxide'], api_field)) AS fields,
    CAST(any_value(past_days) AS INTEGER) AS past_days, CAST(any_value(forecast_days) AS INTEGER) AS forecast_days
  FROM feed_metrics GROUP BY pipeline)
SELECT l.location_id, f.pipeline,
  CASE WHEN f.domain = 'air_quality' THEN 'https://air-quality-api.open-meteo.com/v1/air-quality'
       ELSE 'https://api.open-meteo.com/v1/forecast' END AS api_url,
  l.latitude, l.longitude, f.block, f.fields, f.past_days, f.forecast_days, 'UTC' AS timezone
FROM locations l, f WHERE l.active
"""
