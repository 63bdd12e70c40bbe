"""Episodes of high PM2.5 in each city, with the weather around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotide.functions import day_of
from aerotide.operators.versions import latest_versions
from aerotide.plans.readings import latest_sql, sql_nan
from aerotide.sources.tables import read_table

THRESHOLD = 35.0


def _measured(table: DataFrame, *metrics: str) -> DataFrame:
    latest = latest_versions(table.where(F.col("metric").isin(*metrics))).where(~F.isnan("value"))
    return latest.select("city", day_of(F.col("event_time")).alias("day"), "event_time", "metric", F.col("value").cast("double").alias("value"))


def episodes_of(air: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Longest runs of successive readings above ``threshold``, each at most an hour after the one before.

    Runs are found within each day first. Only these few are then put in order
    per city, to join those that go on over midnight.
    """
    by_time = Window.partitionBy("city", "day").orderBy("event_time")
    high = F.col("value") > threshold
    goes_on = F.lag(high).over(by_time) & (F.col("event_time") <= F.lag("event_time").over(by_time) + F.expr("interval 1 hour"))
    marked = _measured(air, "pm2_5").select(
        "city", "day", "event_time", "value", F.lag("event_time").over(by_time).isNull().alias("first"),
        F.lead("event_time").over(by_time).isNull().alias("last"), F.coalesce(goes_on, F.lit(False)).alias("goes_on"))
    numbered = marked.where(high).withColumn("run", F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(by_time))
    runs = numbered.groupBy("city", "day", "run").agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end"), F.count(F.lit(1)).alias("readings"),
        F.max("value").alias("peak"), F.max("first").alias("first"), F.max("last").alias("last"))
    in_city = Window.partitionBy("city").orderBy("start")
    joined = F.col("first") & F.lag("last").over(in_city) & (F.col("start") <= F.lag("end").over(in_city) + F.expr("interval 1 hour"))
    episodes = runs.withColumn("joined", F.coalesce(joined, F.lit(False))).withColumn(
        "episode", F.sum(F.when(F.col("joined"), 0).otherwise(1)).over(in_city))
    return episodes.groupBy("city", "episode").agg(
        F.min("start").alias("started_at"), F.max("end").alias("ended_at"), F.sum("readings").alias("readings"),
        F.max("peak").alias("peak_pm2_5")).drop("episode")


def pollution_episodes_of(air: DataFrame, weather: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each episode with the mean wind speed during it and the rain of the 24 hours before it.

    Weather meets episodes by city and day. Both are null without readings.
    """
    episodes, earlier = episodes_of(air, threshold), F.col("started_at") - F.expr("interval 24 hours")
    days = F.explode(F.sequence(day_of(earlier), day_of(F.col("ended_at"))))
    sky = _measured(weather, "wind_speed_kmh", "precipitation_mm")
    time, start = F.col("event_time"), F.col("started_at")
    wind = (F.col("metric") == "wind_speed_kmh") & time.between(start, F.col("ended_at"))
    rain = (F.col("metric") == "precipitation_mm") & (time >= earlier) & (time < start)
    return episodes.withColumn("day", days).join(sky, ["city", "day"], "left").groupBy(*episodes.columns).agg(
        F.avg(F.when(wind, F.col("value"))).alias("avg_wind_speed_kmh"), F.sum(F.when(rain, F.col("value"))).alias("rain_before_mm"))


def pollution_episodes(spark: SparkSession, base: str, threshold: float = THRESHOLD) -> DataFrame:
    return pollution_episodes_of(read_table(spark, base, "air_quality_metrics"), read_table(spark, base, "hourly_weather_metrics"), threshold)


POLLUTION_EPISODES_SQL = f"""
WITH pm AS (
  SELECT city, event_time, CAST(value AS DOUBLE) AS value,
    lag(value > {THRESHOLD} , 1, FALSE) OVER w AND event_time - lag(event_time) OVER w <= INTERVAL 1 HOUR AS goes_on
  FROM ({latest_sql('air_quality_metrics')}) WHERE metric = 'pm2_5' AND NOT {sql_nan('value')}
  WINDOW w AS (PARTITION BY city ORDER BY event_time)),
numbered AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY city ORDER BY event_time) AS episode
  FROM pm WHERE value > {THRESHOLD}),
episodes AS (
  SELECT city, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS readings, max(value) AS peak_pm2_5
  FROM numbered GROUP BY city, episode),
sky AS (
  SELECT city, event_time, metric, CAST(value AS DOUBLE) AS value
  FROM ({latest_sql('hourly_weather_metrics')}) WHERE NOT {sql_nan('value')}),
wind AS (
  SELECT e.city, started_at, avg(value) AS speed FROM episodes e JOIN sky s
    ON s.city = e.city AND metric = 'wind_speed_kmh' AND event_time BETWEEN started_at AND ended_at GROUP BY 1, 2),
rain AS (
  SELECT e.city, started_at, sum(value) AS fallen FROM episodes e JOIN sky s
    ON s.city = e.city AND metric = 'precipitation_mm' AND event_time >= started_at - INTERVAL 24 HOUR AND event_time < started_at GROUP BY 1, 2)
SELECT e.*, speed AS avg_wind_speed_kmh, fallen AS rain_before_mm
FROM episodes e LEFT JOIN wind USING (city, started_at) LEFT JOIN rain USING (city, started_at)
"""
