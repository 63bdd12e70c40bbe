"""Hourly readings by registered place, since many places share one city name.

Serving rows carry a city as it was spelt at the time, and coordinates. Both
together name the place in the registry.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.functions import normalize_city
from aerotide.plans.locations import valid_coordinates
from aerotide.session import stored, work_database
from aerotide.sources.tables import read_table

HOURLY_TABLES = ("hourly_weather_metrics", "air_quality_metrics")
SITE = ("city", "latitude", "longitude")


def sites_of(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """The registered place of each different (city, latitude, longitude) in ``readings``, where there is one.

    Names match whatever their case, outer blanks and Unicode composition,
    coordinates as the serving tables narrow them. Of several entries for one
    place the smallest ``location_id`` counts.
    """
    registered = (locations.where(valid_coordinates())
                  .select(normalize_city(F.col("city")).alias("name"), *[F.col(c).cast("float").alias(c) for c in SITE[1:]], "location_id", F.col("city").alias("registered"))
                  .groupBy("name", *SITE[1:]).agg(F.min(F.struct("location_id", "registered")).alias("place")))
    # Names are normalised once for each site, not for each reading.
    seen = readings.select(*SITE).distinct().withColumn("name", normalize_city(F.col("city")))
    return seen.join(registered, ["name", *SITE[1:]]).select(*SITE, "place.*")


def assign_places(readings: DataFrame, locations: DataFrame, quarantine: str) -> DataFrame:
    """The latest version of each reading (location_id, event_time, metric); equal times go to the larger value.

    Rows whose place isn't registered replace the content of the catalog table
    ``quarantine``.
    """
    # Stored first, so that Spark knows how few sites there are and sends them to the readings.
    sites = stored(sites_of(readings, locations), "sites")
    readings.join(sites, list(SITE), "left_anti").write.mode("overwrite").saveAsTable(quarantine)
    return (readings.join(sites, list(SITE)).groupBy("location_id", "event_time", "metric")
            .agg(F.max(F.struct("ingested_at", "value", "registered")).alias("last"))
            .select("location_id", "event_time", "metric", F.col("last.registered").alias("city"), "last.value", "last.ingested_at"))


def readings_by_place(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Readings of both hourly tables by place; rows of unknown places go to the table ``quarantine``, or a new one."""
    quarantine = quarantine or f"{work_database(spark)}.unknown_places_{uuid.uuid4().hex[:12]}"
    weather, air = (read_table(spark, base, name).withColumn("table_name", F.lit(name)) for name in HOURLY_TABLES)
    return assign_places(weather.unionByName(air), read_table(spark, base, "locations"), quarantine)


READINGS_BY_PLACE_SQL = r"""
WITH places AS (
  SELECT lower(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g')) AS name, CAST(latitude AS FLOAT) AS latitude,
    CAST(longitude AS FLOAT) AS longitude, min(location_id) AS location_id, arg_min(city, location_id) AS city
  FROM locations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL),
readings AS (
  SELECT * FROM hourly_weather_metrics UNION ALL BY NAME SELECT * FROM air_quality_metrics),
placed AS (
  SELECT p.location_id, r.event_time, r.metric, p.city, r.value, r.ingested_at
  FROM readings r JOIN places p ON p.latitude = r.latitude AND p.longitude = r.longitude
    AND p.name = lower(regexp_replace(nfc_normalize(r.city), '^\s+|\s+$', '', 'g')))
SELECT location_id, event_time, metric, city, value, ingested_at FROM placed
QUALIFY row_number() OVER (PARTITION BY location_id, event_time, metric ORDER BY ingested_at DESC NULLS LAST, value DESC NULLS LAST) = 1
"""
