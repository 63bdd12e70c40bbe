"""A stored daily dashboard table that each load brings up to date.

The table keeps sums and counts for each day and city. It is seeded once from
the serving tables; after that, new messages of the hourly topics are reduced
to partial sums and merged into the days they touch. Other days are neither
read nor written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.functions import day_of
from aerotide.operators import messages
from aerotide.session import new_work_dir
from aerotide.sinks.tables import path_exists
from aerotide.sources.tables import read_table, table_path
from aerotide.sources.topic import table_pattern, topic_stream
from aerotide.streaming.merge import MergedAggregate, merge_batch, partial_schema, read_result, run_merged

WEATHER, AIR = "hourly_weather_raw", "air_quality_raw"
SEED = -1  # comes before the first batch of a stream


def _of(topic: str, metric: str) -> Column:
    """The value as serving tables store it, for one metric of one feed."""
    return F.when((F.col("topic") == topic) & (F.col("metric") == metric), F.col("value").cast("float").cast("double"))


def _mean(name: str) -> Column:
    return F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_sum") / F.col(f"{name}_n"))


def daily_table() -> MergedAggregate:
    """Sums and counts per day and city, and how they become the dashboard's columns."""
    measures = {"temperature": (WEATHER, "temperature_c"), "rain": (WEATHER, "precipitation_mm"), "pm": (AIR, "pm2_5"), "ozone": (AIR, "ozone")}
    partials = {}
    for name, source in measures.items():
        partials[f"{name}_sum"] = (_of(*source), "sum")
        partials[f"{name}_n"] = (_of(*source).isNotNull().cast("bigint"), "sum")
    return MergedAggregate(
        keys=("day", "city"), partition="day", partials=partials,
        finish=lambda t: t.select("day", "city", _mean("temperature").alias("avg_temperature_c"), F.col("rain_sum").alias("total_precipitation_mm"),
                                  _mean("pm").alias("avg_pm2_5"), _mean("ozone").alias("avg_ozone")))


def _readings(rows: DataFrame) -> DataFrame:
    return rows.select("topic", day_of(F.col("event_time")).alias("day"), "city", "metric", "value")


def refresh_daily_table(spark: SparkSession, weather: DataFrame, air: DataFrame, new_messages: DataFrame, target: str) -> DataFrame:
    """Bring the table under ``target`` up to date with the topic stream and return it.

    The first call also seeds it from the serving rows in ``weather`` and
    ``air``; later calls don't read them. A call without new messages changes
    nothing.
    """
    spec, result, progress = daily_table(), f"{target}/days", f"{target}/progress"
    serving = _readings(weather.withColumn("topic", F.lit(WEATHER)).unionByName(air.withColumn("topic", F.lit(AIR))))
    # The stream starts only after the seed is complete; a seed that stopped is repeated for the days it lacks.
    if not path_exists(spark, progress):
        merge_batch(spark, serving, SEED, result, spec)
    run_merged(spark, new_messages, lambda batch: _readings(messages.decode(batch, topics=(WEATHER, AIR))), spec, result, progress)
    return read_result(spark, result, spec, partial_schema(spark, serving.limit(0), spec))


def refresh_daily_dashboards(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The daily table over both hourly serving tables and all messages that arrived since; one row per day and city."""
    target = target or new_work_dir(spark, "daily-table")
    arriving = topic_stream(spark, table_pattern(table_path(base, "topic_messages")), (WEATHER, AIR))
    return refresh_daily_table(spark, read_table(spark, base, "hourly_weather_metrics"), read_table(spark, base, "air_quality_metrics"), arriving, target)
