"""Air quality by day: the European index and a forecast for the coming day."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotide.functions import day_of
from aerotide.operators.versions import latest_versions
from aerotide.plans.readings import latest_sql, sql_nan
from aerotide.sources.tables import read_table

# Upper bounds of bands 1 to 5 in micrograms per cubic metre; band 6 lies above.
INDEX_BANDS = {
    "nitrogen_dioxide": (40, 90, 120, 230, 340),
    "ozone": (50, 100, 130, 240, 380),
    "pm10": (20, 40, 50, 100, 150),
    "pm2_5": (10, 20, 25, 50, 75),
    "sulphur_dioxide": (100, 200, 350, 500, 750),
}
DAILY_MEANS = ("pm10", "pm2_5")  # the index goes by the largest value of the others
LEVELS = ("good", "fair", "moderate", "poor", "very poor", "extremely poor")
FORECAST_SPLIT = "2025-10-01"
HISTORY = ("pm_1", "pm_2", "pm_week", "pm_before", "pm_evening", "wind_1", "rain_1", "temperature_1")


def _measured(table: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    """Latest versions of the metrics' readings without NaN, with their day."""
    latest = latest_versions(table.where(F.col("metric").isin(*metrics)))
    return latest.where(~F.isnan("value")).select("city", day_of(F.col("event_time")).alias("day"), "event_time", "metric", F.col("value").cast("double"))


def _band(metric: str, value: Column) -> Column:
    """The band a day's concentration belongs to; a value on a bound belongs to the lower one."""
    band = F.lit(1)
    for bound in INDEX_BANDS[metric]:
        band = band + (value > bound).cast("int")
    return band


def air_quality_index_of(readings: DataFrame) -> DataFrame:
    """The index of each city and day: its highest band, that band's name and the pollutant behind it."""
    bands = []
    for place, metric in enumerate(INDEX_BANDS):  # in alphabetical order, which decides ties
        value = F.when(F.col("metric") == metric, F.col("value"))
        bands.append(F.struct(_band(metric, (F.avg if metric in DAILY_MEANS else F.max)(value)).alias("band"), F.lit(-place).alias("turn"), F.lit(metric).alias("metric")))
    daily = _measured(readings, tuple(INDEX_BANDS)).groupBy("city", "day").agg(
        F.array_max(F.filter(F.array(*bands), lambda b: b["band"].isNotNull())).alias("worst"))
    return daily.select("city", "day", F.col("worst.band").alias("air_quality_index"),
                        F.element_at(F.array(*map(F.lit, LEVELS)), F.col("worst.band")).alias("level"), F.col("worst.metric").alias("main_pollutant"))


def air_quality_index_daily(spark: SparkSession, base: str) -> DataFrame:
    return air_quality_index_of(read_table(spark, base, "air_quality_metrics"))


AIR_QUALITY_INDEX_DAILY_SQL = f"""
WITH day_values AS (
  SELECT city, CAST(timezone('UTC', event_time) AS DATE) AS day, metric,
    CASE WHEN metric IN {DAILY_MEANS} THEN avg(CAST(value AS DOUBLE)) ELSE max(CAST(value AS DOUBLE)) END AS value
  FROM ({latest_sql('air_quality_metrics')}) WHERE NOT {sql_nan('value')} GROUP BY 1, 2, 3),
bands AS (
  SELECT city, day, metric, 1 + CASE metric
""" + "\n".join(f"    WHEN '{metric}' THEN " + " + ".join(f"CAST(value > {b} AS INTEGER)" for b in bounds) for metric, bounds in INDEX_BANDS.items()) + f"""
    END AS band
  FROM day_values WHERE metric IN {tuple(INDEX_BANDS)})
SELECT city, day, CAST(max(band) AS INTEGER) AS air_quality_index, {list(LEVELS)}[max(band)] AS level,
  first(metric ORDER BY band DESC, metric) AS main_pollutant
FROM bands GROUP BY city, day
"""


def forecast_features(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Each city and day with PM2.5, its mean, and what was known before the day began.

    Earlier PM2.5 counts as that of the last two days, their evening, the week
    and all time; weather as that of the day before, null where missing.
    """
    late = F.when(F.hour("event_time") >= 18, F.col("value"))
    pm = _measured(air, ("pm2_5",)).groupBy("city", "day").agg(F.avg("value").alias("pm"), F.avg(late).alias("evening"))

    def of(metric: str) -> Column:
        return F.when(F.col("metric") == metric, F.col("value"))

    sky = _measured(weather, ("wind_speed_kmh", "precipitation_mm", "temperature_c")).groupBy("city", "day").agg(
        F.avg(of("wind_speed_kmh")).alias("wind"), F.avg(of("precipitation_mm")).alias("rain"), F.avg(of("temperature_c")).alias("temperature"))
    # A city has one row for each day here.
    days = pm.join(sky, ["city", "day"], "left").withColumn("number", F.datediff("day", F.lit("1970-01-01")))
    by_day = Window.partitionBy("city").orderBy("number")

    def earlier(column: str, first: int, last: int = -1) -> Column:
        return F.avg(column).over(by_day.rangeBetween(first, last))

    return days.select(
        "city", "day", "pm", earlier("pm", -1).alias("pm_1"), earlier("pm", -2, -2).alias("pm_2"), earlier("pm", -7).alias("pm_week"),
        earlier("pm", Window.unboundedPreceding).alias("pm_before"), earlier("evening", -1).alias("pm_evening"),
        earlier("wind", -1).alias("wind_1"), earlier("rain", -1).alias("rain_1"), earlier("temperature", -1).alias("temperature_1"))


def pm25_forecast_of(air: DataFrame, weather: DataFrame, split: str = FORECAST_SPLIT) -> DataFrame:
    """PM2.5 of each city and day from ``split`` on, as predicted the evening before and as measured.

    A linear model learns from the days before ``split`` how a day differs from
    the one before it. Missing weather counts as its mean over those days, and
    missing PM2.5 as that of the day before, which is also the whole forecast
    where there are no days to learn from.
    """
    features = forecast_features(air, weather).where("pm_1 is not null")
    new = F.col("day") >= F.lit(split).cast("date")
    known = features.where(~new)
    usual = known.agg(*[F.avg(c).alias(c) for c in HISTORY]).first()
    filled = features.withColumns({c: F.coalesce(c, "pm_1") for c in HISTORY if c.startswith("pm")}).fillna(
        {c: usual[c] or 0.0 for c in HISTORY}).withColumn("change", F.col("pm") - F.col("pm_1"))
    asked = filled.where(new)
    if usual["pm_1"] is None:
        predicted = asked.withColumn("prediction", F.lit(0.0))
    else:
        assembler = VectorAssembler(inputCols=list(HISTORY), outputCol="features")
        model = LinearRegression(labelCol="change", regParam=0.01, solver="normal").fit(assembler.transform(filled.where(~new)))
        predicted = model.transform(assembler.transform(asked))
    return predicted.select("city", "day", F.col("pm").alias("actual_pm2_5"), (F.col("pm_1") + F.col("prediction")).alias("predicted_pm2_5"))


def pm25_day_ahead_forecast(spark: SparkSession, base: str, split: str = FORECAST_SPLIT) -> DataFrame:
    return pm25_forecast_of(read_table(spark, base, "air_quality_metrics"), read_table(spark, base, "hourly_weather_metrics"), split)
