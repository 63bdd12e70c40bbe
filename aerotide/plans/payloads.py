"""Queries over landed API responses: flattening and the payload quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.operators import flatten
from aerotide.operators.json_values import parse_json_text
from aerotide.sources.tables import read_table
from aerotide.specs import feed_specs


def flatten_feed(spark: SparkSession, base: str, pipeline: str) -> DataFrame:
    """Records of one feed's landed responses, as its spec rows describe them."""
    spec = feed_specs(read_table(spark, base, "feed_metrics")).require(pipeline)
    return flatten.records(read_table(spark, base, "payloads"), spec)


def flatten_hourly_weather(spark: SparkSession, base: str) -> DataFrame:
    """Hourly-weather responses as one record per time index and listed field with a value."""
    return flatten_feed(spark, base, "hourly_weather_pipeline")


def flatten_air_quality(spark: SparkSession, base: str) -> DataFrame:
    """Air-quality responses as one record per time index and pollutant with a value."""
    return flatten_feed(spark, base, "air_quality_pipeline")


def flatten_current_weather(spark: SparkSession, base: str) -> DataFrame:
    """Current-weather snapshots as up to four records sharing the snapshot time."""
    return flatten_feed(spark, base, "current_weather_pipeline")


def payload_quarantine_of(payloads: DataFrame, feed_metrics: DataFrame) -> DataFrame:
    """Rejected payloads of every feed, each with one reason.

    Pipelines without spec rows have no fields to check, but a failed fetch or
    a body that is no JSON object is reported for them too.
    """
    specs = feed_specs(feed_metrics)
    known = F.coalesce(F.col("pipeline").isin([spec.pipeline for spec in specs.values()]), F.lit(False))
    is_object = F.try_variant_get(parse_json_text(F.col("body")), "$", "map<string,variant>").isNotNull()
    reason = F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), "http_status").when(~F.coalesce(is_object, F.lit(False)), "not_json")
    out = payloads.where(~known).select("payload_id", "pipeline", "run_id", reason.alias("reason")).where("reason is not null")
    for spec in specs.values():
        out = out.unionByName(flatten.rejects(payloads, spec))
    return out


def payload_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return payload_quarantine_of(read_table(spark, base, "payloads"), read_table(spark, base, "feed_metrics"))
