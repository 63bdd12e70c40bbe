"""Checks of the location registry: invalid coordinates and duplicate places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotide.functions import normalize_city
from aerotide.operators.components import connected_components
from aerotide.sources.tables import read_table
from aerotide.specs import feed_specs

# Two entries denote the same place when their normalised names match and
# both coordinates differ by at most this many degrees.
SAME_PLACE_DEGREES = 0.05


def valid_coordinates() -> F.Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return (lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


def location_registry_check_of(locations: DataFrame) -> DataFrame:
    """Per location: normalised name, coordinate validity, and the entry it duplicates.

    ``duplicate_of`` is the smallest smaller ``location_id`` with the same
    normalised name and exactly the same coordinates.
    """
    named = locations.withColumn("normalized_city", normalize_city(F.col("city")))
    same = Window.partitionBy("normalized_city", "latitude", "longitude")
    first = F.min("location_id").over(same)
    return named.select(
        "location_id", "normalized_city",
        F.coalesce(valid_coordinates(), F.lit(False)).alias("valid_coordinates"),
        F.when(first < F.col("location_id"), first).alias("duplicate_of"),
    )


def location_registry_check(spark: SparkSession, base: str) -> DataFrame:
    return location_registry_check_of(read_table(spark, base, "locations"))


def location_duplicate_groups_of(locations: DataFrame, degrees: float = SAME_PLACE_DEGREES) -> DataFrame:
    """Valid locations grouped transitively by near-identical name and position.

    Entries with equal name and position link to the first of them, which
    stands for all. Candidate pairs among those come from a bucketed spatial
    join: each is keyed by its name and a grid cell twice the link distance
    wide, and is compared only with places of the same name in its own and the
    neighbouring cells, then the exact distance test applies. Groups are the
    connected components of the links.
    """
    cell = 2.0 * degrees
    place = ["name", "latitude", "longitude"]
    entries = locations.where(valid_coordinates()).select(
        F.col("location_id").alias("id"), normalize_city(F.col("city")).alias("name"), "latitude", "longitude")
    firsts = entries.where("name is not null").groupBy(*place).agg(F.min("id").alias("id"))
    copies = entries.join(firsts.withColumnRenamed("id", "dst"), place).where("id != dst").select(F.col("id").alias("src"), "dst")
    nodes = firsts.select(
        "id", *place, F.floor(F.col("latitude") / cell).alias("cy"), F.floor(F.col("longitude") / cell).alias("cx"),
    ).cache()
    shifts = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                       for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    probes = nodes.select("id", "name", "latitude", "longitude", "cy", "cx", F.explode(shifts).alias("s")).select(
        F.col("id").alias("src"), "name", F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"),
        (F.col("cy") + F.col("s.dy")).alias("cy"), (F.col("cx") + F.col("s.dx")).alias("cx"),
    )
    edges = probes.join(nodes, ["name", "cy", "cx"]).where(
        (F.col("src") < F.col("id"))
        & (F.abs(F.col("lat1") - F.col("latitude")) <= degrees)
        & (F.abs(F.col("lon1") - F.col("longitude")) <= degrees)
    ).select("src", F.col("id").alias("dst"))
    comps = connected_components(entries.select("id"), edges.unionByName(copies))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    out = comps.join(sizes, "component").select(F.col("id").alias("location_id"), F.col("component").alias("group_id"),
                       F.col("group_size").cast("bigint"))
    nodes.unpersist()
    return out


def location_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    return location_duplicate_groups_of(read_table(spark, base, "locations"))


LOCATION_REGISTRY_CHECK_SQL = r"""
WITH n AS (
  SELECT location_id, latitude, longitude,
         lower(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g')) AS normalized_city
  FROM locations)
SELECT location_id, normalized_city,
  coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS valid_coordinates,
  CASE WHEN min(location_id) OVER w < location_id THEN min(location_id) OVER w END AS duplicate_of
FROM n
WINDOW w AS (PARTITION BY normalized_city, latitude, longitude)
"""


# Reporting instant for coverage: a feed covers a place when it ingested a
# reading for it within the day before this instant.
COVERAGE_AS_OF = "2026-01-29 00:00:00"


def feed_coverage_by_location_of(locations: DataFrame, serving: dict[str, DataFrame], specs: dict,
                                 as_of=COVERAGE_AS_OF) -> DataFrame:
    """Per active location and feed: its rows in the feed's serving table and whether it is current.

    Serving rows carry the city name and the location's coordinates as
    floats, so rows are matched to a location by normalised name and the
    float-narrowed coordinates; places sharing a name are told apart by
    position. Each serving table is first reduced to one row per (city,
    latitude, longitude), so the name normalisation and the join see places,
    not readings.
    """
    bound = F.lit(str(as_of)).cast("timestamp")
    per_place = None
    for table, rows in serving.items():
        part = rows.groupBy("city", "latitude", "longitude").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.max("event_time").alias("last_event_time"),
            F.max("ingested_at").alias("last_ingested_at"),
        ).withColumn("serving_table", F.lit(table))
        per_place = part if per_place is None else per_place.unionByName(part)
    per_place = per_place.withColumn("_name", normalize_city(F.col("city"))).groupBy(
        "serving_table", "_name", "latitude", "longitude").agg(
        F.sum("row_count").alias("row_count"), F.max("last_event_time").alias("last_event_time"),
        F.max("last_ingested_at").alias("last_ingested_at"))
    feeds = F.array(*[F.struct(F.lit(s.pipeline).alias("pipeline"), F.lit(s.serving_table).alias("serving_table"))
                      for s in sorted(specs.values(), key=lambda s: s.pipeline)])
    wanted = locations.where(F.col("active")).select(
        "location_id", normalize_city(F.col("city")).alias("_name"),
        F.col("latitude").cast("float").alias("latitude"), F.col("longitude").cast("float").alias("longitude"),
        F.inline(feeds),
    )
    joined = wanted.join(per_place, ["serving_table", "_name", "latitude", "longitude"], "left")
    return joined.select(
        "location_id", "pipeline", "serving_table",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        "last_event_time", "last_ingested_at",
        F.coalesce(F.col("last_ingested_at") >= bound - F.expr("INTERVAL 1 DAY"), F.lit(False)).alias("current"),
    )


def feed_coverage_by_location(spark: SparkSession, base: str, as_of=COVERAGE_AS_OF) -> DataFrame:
    """Per active location and feed: rows held, newest times, and whether the feed is current."""
    specs = feed_specs(read_table(spark, base, "feed_metrics"))
    serving = {t: read_table(spark, base, t) for t in sorted({s.serving_table for s in specs.values()})}
    return feed_coverage_by_location_of(read_table(spark, base, "locations"), serving, specs, as_of)
