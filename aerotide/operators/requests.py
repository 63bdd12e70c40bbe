"""The request table: one API request per active location and feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotide.specs import FeedSpec

# Public endpoints of the weather and air-quality APIs.
FORECAST_URL = "https://api.open-meteo.com/v1/forecast"
AIR_QUALITY_URL = "https://air-quality-api.open-meteo.com/v1/air-quality"


def default_endpoint(spec: FeedSpec) -> str:
    return AIR_QUALITY_URL if spec.domain == "air_quality" else FORECAST_URL


def request_table(locations: DataFrame, specs: dict[str, FeedSpec], endpoints: dict[str, str] | None = None) -> DataFrame:
    """Active locations fanned out over the feeds, with each feed's fixed parameters.

    The feeds are configuration (a handful of rows), so they are attached as a
    literal array and exploded: a narrow step per location, no join.
    Coordinates are passed through unchanged, even when out of range.
    """
    endpoints = endpoints or {}
    feeds = F.array(*[
        F.struct(
            F.lit(s.pipeline).alias("pipeline"),
            F.lit(endpoints.get(s.pipeline, default_endpoint(s))).alias("api_url"),
            F.lit(s.block).alias("block"),
            F.lit(",".join(s.api_fields)).alias("fields"),
            F.lit(s.past_days).cast("int").alias("past_days"),
            F.lit(s.forecast_days).cast("int").alias("forecast_days"),
        )
        for s in sorted(specs.values(), key=lambda s: s.pipeline)
    ])
    return (
        locations.where(F.col("active"))
        .select("location_id", "latitude", "longitude", F.explode(feeds).alias("_feed"))
        .select(
            "location_id", "_feed.pipeline", "_feed.api_url", "latitude", "longitude", "_feed.block",
            "_feed.fields", "_feed.past_days", "_feed.forecast_days", F.lit("UTC").alias("timezone"),
        )
    )
