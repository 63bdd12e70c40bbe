"""Queries over the latest version of each reading.

The serving tables keep every fetch of an hour (each daily fetch re-sends
past days and one forecast day) and sometimes whole loads twice. These
queries first reduce each (city, event_time, metric) to its latest version
(:mod:`aerotide.operators.versions`) so that repeats and forecasts do not
blend in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotide.functions import day_of, month_key
from aerotide.operators.versions import by_reading, latest_versions, latest_versions_with_counts
from aerotide.session import new_work_dir
from aerotide.sinks import latest_table
from aerotide.sources.tables import read_table

HOURLY_WEATHER_METRICS = (
    "temperature_c", "humidity_pct", "wind_speed_kmh", "precipitation_mm", "surface_pressure_hpa",
)

# Reporting instant of the bundled snapshot tables (see dashboards.REPORT_AS_OF).
SNAPSHOT_AS_OF = "2026-01-29 00:00:00"

# PM2.5 hourly threshold in µg/m³ for exceedance counts.
PM25_THRESHOLD = 35.0

# Cities per day in the pollution ranking.
TOP_CITIES = 10

MICROS_PER_DAY = 86_400_000_000


def _not_nan(col: str = "value") -> F.Column:
    return ~F.isnan(F.col(col))


def latest_sql(table: str, where: str = "TRUE") -> str:
    """DuckDB CTE body picking each reading's latest version (same tie order as Spark)."""
    return f"""
    SELECT * FROM (
      SELECT *, row_number() OVER (
          PARTITION BY city, event_time, metric
          ORDER BY ingested_at DESC, value DESC, unit DESC, latitude DESC, longitude DESC) AS rn,
        count(*) OVER (PARTITION BY city, event_time, metric) AS versions,
        count(DISTINCT ingested_at) OVER (PARTITION BY city, event_time, metric) AS distinct_ingests
      FROM {table} WHERE {where}) WHERE rn = 1"""


def sql_nan(column: str) -> str:
    """NaN test for the DuckDB SQL; compares text because DuckDB folds isnan() on
    Parquet views from column statistics that do not record NaN."""
    return f"(lower(CAST({column} AS VARCHAR)) IN ('nan', '-nan'))"


_UTC_DAY = "CAST(timezone('UTC', event_time) AS DATE)"
_UTC_MONTH = "(year(timezone('UTC', event_time)) * 100 + month(timezone('UTC', event_time)))"


# ------------------------------------------------------- latest versions


def latest_reading_version_of(hourly: DataFrame) -> DataFrame:
    """One row per reading: its latest version, row count and distinct ingests."""
    return latest_versions_with_counts(by_reading(hourly))


def latest_reading_version(spark: SparkSession, base: str) -> DataFrame:
    return latest_reading_version_of(read_table(spark, base, "hourly_weather_metrics"))


LATEST_READING_VERSION_SQL = f"""
SELECT city, event_time, metric, latitude, longitude, value, unit, ingested_at,
       versions, distinct_ingests
FROM ({latest_sql('hourly_weather_metrics')})
"""


def _daily_dedup(hourly: DataFrame, metric: str, agg, name: str) -> DataFrame:
    latest = latest_versions(hourly.where(F.col("metric") == metric))
    return latest.groupBy(day_of("event_time").alias("day"), "city").agg(
        agg(F.col("value").cast("double")).alias(name),
        F.count(F.lit(1)).alias("hours"),
    )


def daily_avg_temperature_dedup_of(hourly: DataFrame) -> DataFrame:
    """Daily mean temperature per city over latest versions; ``hours`` averaged."""
    return _daily_dedup(hourly, "temperature_c", F.avg, "avg_temperature_c")


def daily_avg_temperature_dedup(spark: SparkSession, base: str) -> DataFrame:
    return daily_avg_temperature_dedup_of(read_table(spark, base, "hourly_weather_metrics"))


def daily_precipitation_dedup_of(hourly: DataFrame) -> DataFrame:
    """Daily precipitation per city counting each hour once (its latest version)."""
    return _daily_dedup(hourly, "precipitation_mm", F.sum, "total_precipitation_mm")


def daily_precipitation_dedup(spark: SparkSession, base: str) -> DataFrame:
    return daily_precipitation_dedup_of(read_table(spark, base, "hourly_weather_metrics"))


DAILY_AVG_TEMPERATURE_DEDUP_SQL = f"""
SELECT {_UTC_DAY} AS day, city, avg(CAST(value AS DOUBLE)) AS avg_temperature_c, count(*) AS hours
FROM ({latest_sql('hourly_weather_metrics', "metric = 'temperature_c'")})
GROUP BY 1, 2
"""

DAILY_PRECIPITATION_DEDUP_SQL = f"""
SELECT {_UTC_DAY} AS day, city, sum(CAST(value AS DOUBLE)) AS total_precipitation_mm, count(*) AS hours
FROM ({latest_sql('hourly_weather_metrics', "metric = 'precipitation_mm'")})
GROUP BY 1, 2
"""


# ----------------------------------------------------------- wide pivots


def _latest_wide(df: DataFrame, metrics, other_metrics: bool = False) -> DataFrame:
    """Per (city, event_time), each metric's latest value in one aggregate.

    A conditional ``max`` of (ingested_at, value) per metric picks the latest
    version and pivots in the same pass, so the result is hash-partitioned by
    (city, event_time), ready for a join on that key without another shuffle.
    With ``other_metrics``, hours that hold only unlisted metrics appear too.
    """
    aggs = [
        F.max(F.when(F.col("metric") == m, F.struct("ingested_at", "value"))).alias(f"_{m}")
        for m in metrics
    ]
    rows = df if other_metrics else df.where(F.col("metric").isin(*metrics))
    grouped = rows.groupBy("city", "event_time").agg(*aggs)
    return grouped.select(
        "city", "event_time", *[F.col(f"_{m}.value").cast("double").alias(m) for m in metrics]
    )


def hourly_weather_wide_of(hourly: DataFrame) -> DataFrame:
    """One row per city and hour with each weather metric's latest value."""
    return _latest_wide(hourly, HOURLY_WEATHER_METRICS, other_metrics=True)


def hourly_weather_wide(spark: SparkSession, base: str) -> DataFrame:
    return hourly_weather_wide_of(read_table(spark, base, "hourly_weather_metrics"))


HOURLY_WEATHER_WIDE_SQL = f"""
SELECT city, event_time,
""" + ",\n".join(
    f"  CAST(max(value) FILTER (WHERE metric = '{m}') AS DOUBLE) AS {m}" for m in HOURLY_WEATHER_METRICS
) + f"""
FROM ({latest_sql('hourly_weather_metrics')})
WHERE metric IN ({', '.join(repr(m) for m in HOURLY_WEATHER_METRICS)})
GROUP BY city, event_time
"""


def weather_air_hourly_join_of(hourly: DataFrame, air: DataFrame) -> DataFrame:
    """City-hours with weather (temperature or wind) and PM2.5, latest values side by side."""
    weather = _latest_wide(hourly, ("temperature_c", "wind_speed_kmh")).where(
        F.col("temperature_c").isNotNull() | F.col("wind_speed_kmh").isNotNull()
    )
    pm = _latest_wide(air, ("pm2_5",))
    return weather.join(pm, ["city", "event_time"], "inner").select(
        "city", "event_time", "temperature_c", "wind_speed_kmh", "pm2_5"
    )


def weather_air_hourly_join(spark: SparkSession, base: str) -> DataFrame:
    return weather_air_hourly_join_of(
        read_table(spark, base, "hourly_weather_metrics"), read_table(spark, base, "air_quality_metrics")
    )


WEATHER_AIR_HOURLY_JOIN_SQL = f"""
WITH w AS (
  SELECT city, event_time,
    CAST(max(value) FILTER (WHERE metric = 'temperature_c') AS DOUBLE) AS temperature_c,
    CAST(max(value) FILTER (WHERE metric = 'wind_speed_kmh') AS DOUBLE) AS wind_speed_kmh
  FROM ({latest_sql('hourly_weather_metrics', "metric IN ('temperature_c', 'wind_speed_kmh')")})
  GROUP BY city, event_time),
a AS (
  SELECT city, event_time, CAST(value AS DOUBLE) AS pm2_5
  FROM ({latest_sql('air_quality_metrics', "metric = 'pm2_5'")}))
SELECT w.city, w.event_time, temperature_c, wind_speed_kmh, pm2_5
FROM w JOIN a ON w.city = a.city AND w.event_time = a.event_time
"""


def wind_pm25_correlation_of(hourly: DataFrame, air: DataFrame) -> DataFrame:
    """Per city, Pearson correlation of wind speed and PM2.5 over shared hours.

    The per-city statistics are partial aggregates, so a city holding a large
    share of the hours does not concentrate work in one task.
    """
    pairs = weather_air_hourly_join_of(hourly, air).where(
        F.col("wind_speed_kmh").isNotNull() & F.col("pm2_5").isNotNull()
        & _not_nan("wind_speed_kmh") & _not_nan("pm2_5")
    )
    stats = pairs.groupBy("city").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr("wind_speed_kmh", "pm2_5").alias("_r"),
        F.var_pop("wind_speed_kmh").alias("_vx"),
        F.var_pop("pm2_5").alias("_vy"),
    )
    usable = (F.col("pairs") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select("city", "pairs", F.when(usable, F.col("_r")).alias("correlation"))


def wind_pm25_correlation(spark: SparkSession, base: str) -> DataFrame:
    return wind_pm25_correlation_of(
        read_table(spark, base, "hourly_weather_metrics"), read_table(spark, base, "air_quality_metrics")
    )


WIND_PM25_CORRELATION_SQL = f"""
WITH j AS ({WEATHER_AIR_HOURLY_JOIN_SQL}),
p AS (SELECT * FROM j WHERE wind_speed_kmh IS NOT NULL AND pm2_5 IS NOT NULL
      AND NOT {sql_nan('wind_speed_kmh')} AND NOT {sql_nan('pm2_5')})
SELECT city, count(*) AS pairs,
  CASE WHEN count(*) >= 3 AND var_pop(wind_speed_kmh) > 0 AND var_pop(pm2_5) > 0
       THEN corr(wind_speed_kmh, pm2_5) END AS correlation
FROM p GROUP BY city
"""


# --------------------------------------------------------- monthly stats


def monthly_city_climate_of(hourly: DataFrame, air: DataFrame) -> DataFrame:
    """Monthly count, mean, min, max and sample deviation per city and metric."""
    latest = latest_versions(hourly).unionByName(latest_versions(air)).where(_not_nan())
    v = F.col("value").cast("double")
    return latest.groupBy(month_key(F.col("event_time")).alias("event_month"), "city", "metric").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(v).alias("mean_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.stddev_samp(v).alias("stddev_value"),
    )


def monthly_city_climate(spark: SparkSession, base: str) -> DataFrame:
    return monthly_city_climate_of(
        read_table(spark, base, "hourly_weather_metrics"), read_table(spark, base, "air_quality_metrics")
    )


MONTHLY_CITY_CLIMATE_SQL = f"""
WITH l AS (
  SELECT event_time, city, metric, value FROM ({latest_sql('hourly_weather_metrics')})
  UNION ALL
  SELECT event_time, city, metric, value FROM ({latest_sql('air_quality_metrics')}))
SELECT CAST({_UTC_MONTH} AS INTEGER) AS event_month, city, metric, count(*) AS readings,
  avg(CAST(value AS DOUBLE)) AS mean_value, min(CAST(value AS DOUBLE)) AS min_value,
  max(CAST(value AS DOUBLE)) AS max_value, stddev_samp(CAST(value AS DOUBLE)) AS stddev_value
FROM l WHERE NOT {sql_nan('value')}
GROUP BY 1, 2, 3
"""


def temperature_anomaly_of(hourly: DataFrame) -> DataFrame:
    """Each city-day's mean temperature minus the mean of that city's day means in the month."""
    latest = latest_versions(hourly.where(F.col("metric") == "temperature_c")).where(_not_nan())
    daily = latest.groupBy("city", day_of("event_time").alias("day")).agg(
        F.avg(F.col("value").cast("double")).alias("day_mean")
    )
    month = Window.partitionBy("city", month_key(F.col("day").cast("timestamp")))
    return daily.select(
        "city", "day", "day_mean", F.avg("day_mean").over(month).alias("month_mean")
    ).withColumn("anomaly", F.col("day_mean") - F.col("month_mean"))


def temperature_anomaly(spark: SparkSession, base: str) -> DataFrame:
    return temperature_anomaly_of(read_table(spark, base, "hourly_weather_metrics"))


TEMPERATURE_ANOMALY_SQL = f"""
WITH d AS (
  SELECT city, {_UTC_DAY} AS day, avg(CAST(value AS DOUBLE)) AS day_mean
  FROM ({latest_sql('hourly_weather_metrics', "metric = 'temperature_c'")})
  WHERE NOT {sql_nan('value')} GROUP BY 1, 2)
SELECT city, day, day_mean,
  avg(day_mean) OVER (PARTITION BY city, year(day) * 100 + month(day)) AS month_mean,
  day_mean - avg(day_mean) OVER (PARTITION BY city, year(day) * 100 + month(day)) AS anomaly
FROM d
"""


# ---------------------------------------------------------- air quality


def _latest_pm25(air: DataFrame) -> DataFrame:
    return latest_versions(air.where(F.col("metric") == "pm2_5")).where(_not_nan()).select(
        "city", "event_time", F.col("value").cast("double").alias("value")
    )


def pm25_exceedance_hours_of(air: DataFrame, threshold: float = PM25_THRESHOLD) -> DataFrame:
    """Per city and day: readings, readings above ``threshold``, and the peak."""
    return _latest_pm25(air).groupBy("city", day_of("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("hours_reported"),
        F.count(F.when(F.col("value") > F.lit(float(threshold)), True)).alias("hours_over"),
        F.max("value").alias("max_pm2_5"),
    )


def pm25_exceedance_hours(spark: SparkSession, base: str, threshold: float = PM25_THRESHOLD) -> DataFrame:
    return pm25_exceedance_hours_of(read_table(spark, base, "air_quality_metrics"), threshold)


_LATEST_PM25_SQL = f"""
  SELECT city, event_time, CAST(value AS DOUBLE) AS value
  FROM ({latest_sql('air_quality_metrics', "metric = 'pm2_5'")}) WHERE NOT {sql_nan('value')}"""

PM25_EXCEEDANCE_HOURS_SQL = f"""
SELECT city, {_UTC_DAY} AS day, count(*) AS hours_reported,
  count(*) FILTER (WHERE value > 35.0) AS hours_over, max(value) AS max_pm2_5
FROM ({_LATEST_PM25_SQL}) GROUP BY 1, 2
"""


def with_halo(df: DataFrame) -> DataFrame:
    """Each row twice: in its own UTC day (``_own``) and as halo of the next day.

    ``_bucket`` is the day a copy belongs to. One pass over the input emits
    both copies, so windows over (key, ``_bucket``) see the previous day too.
    """
    day = day_of("event_time")
    copies = F.array(
        F.struct(day.alias("_bucket"), F.lit(True).alias("_own")),
        F.struct(F.date_add(day, 1).alias("_bucket"), F.lit(False).alias("_own")),
    )
    return df.select("*", F.inline(copies))


def rolling_24h_pm25_of(air: DataFrame) -> DataFrame:
    """Trailing 24-hour mean PM2.5 at every reported city-hour.

    The window frame is (t - 24h, t]. Rows are windowed per (city, day) and
    each day also receives a copy of the previous day's rows as a halo, so
    every frame is complete while no window partition spans more than two
    days of one city: a city with a large share of the rows is split by day.
    """
    frame = (
        Window.partitionBy("city", "_bucket")
        .orderBy(F.unix_micros("event_time"))
        .rangeBetween(-(MICROS_PER_DAY - 1), 0)
    )
    return (
        with_halo(_latest_pm25(air))
        .select(
            "city", "event_time", F.col("value").alias("pm2_5"), "_own",
            F.avg("value").over(frame).alias("mean_24h"),
            F.count(F.lit(1)).over(frame).alias("readings_24h"),
        )
        .where("_own")
        .drop("_own")
    )


def rolling_24h_pm25(spark: SparkSession, base: str) -> DataFrame:
    return rolling_24h_pm25_of(read_table(spark, base, "air_quality_metrics"))


ROLLING_24H_PM25_SQL = f"""
WITH p AS ({_LATEST_PM25_SQL})
SELECT city, event_time, value AS pm2_5,
  avg(value) OVER w AS mean_24h, count(*) OVER w AS readings_24h
FROM p
WINDOW w AS (PARTITION BY city ORDER BY event_time
             RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)
"""


def top_polluted_cities_daily_of(air: DataFrame, k: int = TOP_CITIES, spread: int = 32) -> DataFrame:
    """For each day, the ``k`` cities with the highest mean PM2.5 (rank 1 = worst).

    Ranking runs in two stages: cities are first ranked within (day, hash
    bucket) and only each bucket's top ``k`` reach the per-day ranking, so a
    day's final window sorts at most ``k * spread`` rows however many cities
    report. The result is exact: a city outside its bucket's top ``k`` has
    ``k`` cities above it and cannot be in the day's top ``k``.
    """
    daily = _latest_pm25(air).groupBy(day_of("event_time").alias("day"), "city").agg(
        F.avg("value").alias("avg_pm2_5")
    )
    order = [F.col("avg_pm2_5").desc(), F.col("city").asc()]
    bucket = F.pmod(F.xxhash64("city"), F.lit(spread))
    first = daily.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("day", "_b").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("day", F.col("rank").cast("int"), "city", "avg_pm2_5")


def top_polluted_cities_daily(spark: SparkSession, base: str, k: int = TOP_CITIES) -> DataFrame:
    return top_polluted_cities_daily_of(read_table(spark, base, "air_quality_metrics"), k)


TOP_POLLUTED_CITIES_DAILY_SQL = f"""
WITH d AS (SELECT {_UTC_DAY} AS day, city, avg(value) AS avg_pm2_5 FROM ({_LATEST_PM25_SQL}) GROUP BY 1, 2),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY avg_pm2_5 DESC, city ASC) AS INTEGER) AS rank,
             city, avg_pm2_5 FROM d)
SELECT * FROM r WHERE rank <= 10
"""


# ------------------------------------------------------------- gap fill


def hourly_gap_fill_of(hourly: DataFrame) -> DataFrame:
    """Every hour of each (city, metric) series, carrying the last value into gaps.

    The latest versions are read once and summarised per series and day: the
    day's readings as a sorted array (one per hour, so at most 24 entries).
    A window over each series' reading days (one row per day, never one per
    reading) supplies the value carried in from the previous reading day, the
    next reading day and the series' first and last hour. Each reading day
    then expands to itself and the empty days up to the next reading day, and
    each of those days to its hours, filled from the day's array. No task
    holds a whole series' hours.
    """
    latest = latest_versions(hourly).where(_not_nan()).select(
        "city", "metric", "event_time", F.col("value").cast("double").alias("value")
    )
    per_day = latest.groupBy("city", "metric", day_of("event_time").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("event_time", "value"))).alias("_readings")
    )
    series = Window.partitionBy("city", "metric").orderBy("day")
    whole = Window.partitionBy("city", "metric")
    last_of_day = F.element_at(F.col("_readings"), -1)
    days = per_day.select(
        "city", "metric", "day", "_readings",
        F.lag(last_of_day.getField("value")).over(series).alias("_carry_in"),
        F.lead("day").over(series).alias("_next_day"),
        F.min(F.col("_readings")[0].getField("event_time")).over(whole).alias("_first"),
        F.max(last_of_day.getField("event_time")).over(whole).alias("_last"),
    ).select(
        "*",
        F.explode(F.sequence(F.col("day"), F.coalesce(F.date_sub("_next_day", 1), F.col("day")))).alias("_grid_day"),
    )
    own_day = F.col("_grid_day") == F.col("day")
    day_start = F.col("_grid_day").cast("timestamp")
    first_whole_hour = F.date_trunc("hour", F.col("_first") + F.expr("INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND"))
    first_hour = F.greatest(first_whole_hour, day_start)
    last_hour = F.least(F.col("_last"), day_start + F.expr("INTERVAL 23 HOURS"))
    # A day without a whole hour between the series' first and last reading has none to fill.
    hours = F.when(first_hour <= last_hour, F.sequence(first_hour, F.greatest(first_hour, last_hour), F.expr("INTERVAL 1 HOUR")))
    readings = F.col("_readings")
    day_last = last_of_day.getField("value")

    def cell(h):
        earlier = F.filter(readings, lambda r: r.getField("event_time") <= h)
        present = F.exists(readings, lambda r: r.getField("event_time") == h)
        value = F.when(own_day, F.coalesce(F.try_element_at(earlier, F.lit(-1)).getField("value"), F.col("_carry_in"))
                       ).otherwise(day_last)
        return F.struct(h.alias("event_time"), value.alias("value"), (~(own_day & present)).alias("filled"))

    return days.select("city", "metric", F.inline(F.transform(hours, cell))).select(
        "city", "metric", "event_time", "value", "filled"
    )


def hourly_gap_fill(spark: SparkSession, base: str) -> DataFrame:
    return hourly_gap_fill_of(read_table(spark, base, "hourly_weather_metrics"))


# ----------------------------------------------------- forecast revisions


def forecast_revision_spread_of(hourly: DataFrame) -> DataFrame:
    """Per reading fetched at least twice: fetches, value range, first and last value."""
    clean = hourly.where(_not_nan()).select("city", "event_time", "metric", "ingested_at",
                                            F.col("value").cast("double").alias("value"))
    per_fetch = by_reading(clean).groupBy("city", "event_time", "metric", "ingested_at").agg(
        F.max("value").alias("_top"), F.min("value").alias("_lo")
    )
    per_reading = per_fetch.groupBy("city", "event_time", "metric").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("_lo").alias("min_value"),
        F.max("_top").alias("max_value"),
        F.min_by("_top", "ingested_at").alias("first_value"),
        F.max_by("_top", "ingested_at").alias("last_value"),
    )
    return per_reading.where(F.col("fetches") >= 2).select(
        "city", "event_time", "metric", "fetches", "min_value", "max_value",
        (F.col("max_value") - F.col("min_value")).alias("spread"), "first_value", "last_value",
    )


def forecast_revision_spread(spark: SparkSession, base: str) -> DataFrame:
    return forecast_revision_spread_of(read_table(spark, base, "hourly_weather_metrics"))


FORECAST_REVISION_SPREAD_SQL = f"""
WITH c AS (SELECT city, event_time, metric, ingested_at, CAST(value AS DOUBLE) AS value
           FROM hourly_weather_metrics WHERE NOT {sql_nan('value')}),
f AS (SELECT city, event_time, metric, ingested_at, max(value) AS top, min(value) AS lo
      FROM c GROUP BY 1, 2, 3, 4)
SELECT city, event_time, metric, count(*) AS fetches, min(lo) AS min_value, max(top) AS max_value,
  max(top) - min(lo) AS spread, arg_min(top, ingested_at) AS first_value, arg_max(top, ingested_at) AS last_value
FROM f GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def forecast_bias_correction_of(hourly: DataFrame) -> DataFrame:
    """Per metric, a least-squares line from forecast values to later observed values.

    A reading's observed value is its latest version when that version was
    fetched at or after the hour; every row fetched before its hour is a
    forecast paired with it. Forecast rows are first counted per (reading,
    value), so copies of a reading collapse map-side and the join sees one
    weighted row per distinct forecast. The fit uses weighted moments taken
    about the per-metric means (two passes over the weighted pairs), which
    keeps them accurate for large values.
    """
    clean = hourly.where(_not_nan()).select(
        "city", "event_time", "metric", "ingested_at", F.col("value").cast("double").alias("value")
    )
    observed = latest_versions(clean).where(F.col("ingested_at") >= F.col("event_time")).select(
        "city", "event_time", "metric", F.col("value").alias("observed")
    )
    forecasts = clean.where(F.col("event_time") > F.col("ingested_at")).groupBy(
        "city", "event_time", "metric", F.col("value").alias("forecast")
    ).agg(F.count(F.lit(1)).alias("_w"))
    pairs = forecasts.join(observed, ["city", "event_time", "metric"], "inner").select(
        "metric", "forecast", "observed", F.col("_w").cast("double").alias("_w"))
    w, f, o = F.col("_w"), F.col("forecast"), F.col("observed")
    means = pairs.groupBy("metric").agg(
        F.sum("_w").alias("_n"),
        (F.sum(w * f) / F.sum("_w")).alias("_mf"),
        (F.sum(w * o) / F.sum("_w")).alias("_mo"),
        (F.sum(w * (o - f) * (o - f)) / F.sum("_w")).alias("_mse"),
    ).where(F.col("_n") >= 2)
    # One row per metric: a bounded table, broadcast to centre the pairs.
    centred = pairs.join(F.broadcast(means), "metric").select(
        "metric", "_n", "_mf", "_mo", "_mse", w.alias("w"),
        (f - F.col("_mf")).alias("df"), (o - F.col("_mo")).alias("do"))
    m = centred.groupBy("metric", "_n", "_mf", "_mo", "_mse").agg(
        (F.sum(F.col("w") * F.col("df") * F.col("df")) / F.first("_n")).alias("_vf"),
        (F.sum(F.col("w") * F.col("do") * F.col("do")) / F.first("_n")).alias("_vo"),
        (F.sum(F.col("w") * F.col("df") * F.col("do")) / F.first("_n")).alias("_c"),
    )
    slope = F.when(F.col("_vf") > 0, F.col("_c") / F.col("_vf"))
    resid = F.when(
        F.col("_vf") > 0, F.col("_vo") - F.col("_c") * F.col("_c") / F.col("_vf")
    ).otherwise(F.col("_vo"))
    return m.select(
        "metric", F.col("_n").cast("bigint").alias("pairs"),
        F.when(F.col("_vf") > 0, F.col("_mo") - slope * F.col("_mf")).otherwise(F.col("_mo")).alias("intercept"),
        slope.alias("slope"),
        F.sqrt("_mse").alias("rmse_before"),
        F.sqrt(F.greatest(resid, F.lit(0.0))).alias("rmse_after"),
    )


def forecast_bias_correction(spark: SparkSession, base: str) -> DataFrame:
    return forecast_bias_correction_of(read_table(spark, base, "hourly_weather_metrics"))


# ----------------------------------------------------- current snapshot


def latest_current_snapshot_of(current: DataFrame, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """The latest current-weather value per city and metric at or before ``as_of``."""
    bound = as_of if isinstance(as_of, F.Column) else F.lit(str(as_of)).cast("timestamp")
    best = current.where(F.col("event_time") <= bound).groupBy("city", "metric").agg(
        F.max(F.struct("event_time", "ingested_at", "value")).alias("_b")
    )
    return best.select(
        "city", "metric", F.col("_b.event_time").alias("event_time"),
        F.col("_b.ingested_at").alias("ingested_at"), F.col("_b.value").cast("double").alias("value"),
    )


def latest_current_snapshot(spark: SparkSession, base: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return latest_current_snapshot_of(read_table(spark, base, "current_weather_metrics"), as_of)


LATEST_CURRENT_SNAPSHOT_SQL = """
SELECT city, metric, event_time, ingested_at, CAST(value AS DOUBLE) AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY city, metric ORDER BY event_time DESC, ingested_at DESC, value DESC) AS rn
  FROM current_weather_metrics WHERE event_time <= TIMESTAMPTZ '2026-01-29 00:00:00+00') WHERE rn = 1
"""


# ----------------------------------------------------- keyed latest table


def lake_in_serving_form(lake: DataFrame) -> DataFrame:
    """Lake rows compared as the serving table stores them: float values, whole-second ingests."""
    return lake.select(
        "city", "event_time", "metric", F.col("value").cast("float").alias("value"), "unit",
        F.date_trunc("second", "ingested_at").alias("ingested_at"),
    )


def upsert_latest_readings(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Build the latest-readings table from the serving table, then merge the lake into it.

    Returns the table after the merge; ``source_table`` tells which input
    each surviving row came from.
    """
    path = path or f"{new_work_dir(spark, 'latest-readings')}/table"
    serving = read_table(spark, base, "hourly_weather_metrics").select(
        "city", "event_time", "metric", "value", "unit", "ingested_at")
    latest_table.upsert(spark, path, serving, "serving")
    latest_table.upsert(spark, path, lake_in_serving_form(read_table(spark, base, "hourly_weather_lake")), "lake")
    return latest_table.read(spark, path)


HOURLY_GAP_FILL_SQL = f"""
WITH l AS (
  SELECT city, metric, event_time, CAST(value AS DOUBLE) AS value
  FROM ({latest_sql('hourly_weather_metrics')}) WHERE NOT {sql_nan('value')}),
s AS (SELECT city, metric, min(event_time) AS f, max(event_time) AS t FROM l GROUP BY 1, 2),
g AS (SELECT city, metric, unnest(generate_series(f, t, INTERVAL 1 HOUR)) AS event_time FROM s)
SELECT g.city, g.metric, g.event_time,
  last_value(l.value IGNORE NULLS) OVER (PARTITION BY g.city, g.metric ORDER BY g.event_time
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
  l.value IS NULL AS filled
FROM g LEFT JOIN l ON g.city = l.city AND g.metric = l.metric AND g.event_time = l.event_time
"""

FORECAST_BIAS_CORRECTION_SQL = f"""
WITH c AS (
  SELECT city, event_time, metric, ingested_at, CAST(value AS DOUBLE) AS value
  FROM hourly_weather_metrics WHERE NOT {sql_nan('value')}),
r AS (SELECT *, row_number() OVER (PARTITION BY city, event_time, metric ORDER BY ingested_at DESC, value DESC) AS rn
      FROM c),
o AS (SELECT city, event_time, metric, value AS observed FROM r WHERE rn = 1 AND ingested_at >= event_time),
p AS (SELECT c.metric, c.value AS f, o.observed AS o FROM c
      JOIN o ON c.city = o.city AND c.event_time = o.event_time AND c.metric = o.metric
      WHERE c.event_time > c.ingested_at),
fit AS (
  SELECT metric, count(*) AS pairs,
    CASE WHEN var_pop(f) > 0 THEN regr_slope(o, f) END AS slope,
    CASE WHEN var_pop(f) > 0 THEN regr_intercept(o, f) ELSE avg(o) END AS intercept
  FROM p GROUP BY metric HAVING count(*) >= 2)
SELECT p.metric, any_value(fit.pairs) AS pairs, any_value(fit.intercept) AS intercept, any_value(fit.slope) AS slope,
  sqrt(avg((o - f) * (o - f))) AS rmse_before,
  sqrt(avg((o - (fit.intercept + coalesce(fit.slope, 0) * f))
           * (o - (fit.intercept + coalesce(fit.slope, 0) * f)))) AS rmse_after
FROM p JOIN fit ON p.metric = fit.metric GROUP BY p.metric
"""

UPSERT_LATEST_READINGS_SQL = """
WITH u AS (
  SELECT city, event_time, metric, value, unit, ingested_at, 1 AS held, 'serving' AS source_table
  FROM hourly_weather_metrics
  UNION ALL
  SELECT city, event_time, metric, CAST(value AS FLOAT), unit, date_trunc('second', ingested_at), 0, 'lake'
  FROM hourly_weather_lake),
r AS (SELECT *, row_number() OVER (PARTITION BY city, event_time, metric
          ORDER BY ingested_at DESC, value DESC, held DESC, unit DESC NULLS LAST, source_table DESC) AS rn FROM u)
SELECT city, event_time, metric, value, unit, ingested_at, source_table FROM r WHERE rn = 1
"""
