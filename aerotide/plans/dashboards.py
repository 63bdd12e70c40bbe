"""The dashboard queries: KPI cards, daily charts, PM2.5 trend, heat map, counts.

Repeated and re-fetched rows are part of these results on purpose: the
dashboards read the serving tables as loaded. The ``*_dedup`` variants in
:mod:`aerotide.plans.readings` count each reading once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.functions import day_of
from aerotide.sources.tables import SERVING_TABLES, read_table

# Reporting instant of the bundled snapshot tables; pass another as_of for
# live use (for example the current time).
REPORT_AS_OF = "2026-01-29 00:00:00"

# Default number of readings in the PM2.5 trend chart.
TREND_LIMIT = 3000


def _as_of_literal(as_of) -> F.Column:
    """An instant given as text (read in the session's UTC zone) or a timestamp column."""
    if isinstance(as_of, F.Column):
        return as_of
    return F.lit(str(as_of)).cast("timestamp")


def since(df: DataFrame, lower: F.Column) -> DataFrame:
    """Rows with ``event_time >= lower``, also bounding ``event_month`` when present.

    A month-partitioned serving table is only pruned by a predicate on its
    partition column, so the month bound is added next to the time bound.
    """
    out = df.where(F.col("event_time") >= lower)
    if "event_month" in df.columns:
        out = out.where(F.col("event_month") >= (F.year(lower) * 100 + F.month(lower)))
    return out


# ---------------------------------------------------------------- KPI cards


def current_kpis_of(current: DataFrame, as_of=REPORT_AS_OF, fill_empty: bool = False) -> DataFrame:
    """Per city, the largest temperature, humidity and wind speed since ``as_of`` minus a day.

    There is no upper bound, so forecast rows count. A city with only other
    metrics still gets a row (all three null, or 0.0 with ``fill_empty``, as
    some SQL engines report an empty conditional maximum). NaN is the largest
    value.
    """
    lower = _as_of_literal(as_of) - F.expr("INTERVAL 1 DAY")
    rows = since(current.select("event_time", "city", "metric", "value", *(
        ["event_month"] if "event_month" in current.columns else [])), lower)

    def largest(metric: str) -> F.Column:
        top = F.max(F.when(F.col("metric") == metric, F.col("value"))).cast("double")
        return (F.coalesce(top, F.lit(0.0)) if fill_empty else top).alias(metric)

    return (
        rows.groupBy("city")
        .agg(largest("temperature_c"), largest("humidity_pct"), largest("wind_speed_kmh"))
        .orderBy("city")
    )


def current_kpis(spark: SparkSession, base: str, as_of=REPORT_AS_OF) -> DataFrame:
    return current_kpis_of(read_table(spark, base, "current_weather_metrics"), as_of)


CURRENT_KPIS_SQL = """
SELECT city,
       CAST(max(value) FILTER (WHERE metric = 'temperature_c') AS DOUBLE) AS temperature_c,
       CAST(max(value) FILTER (WHERE metric = 'humidity_pct') AS DOUBLE) AS humidity_pct,
       CAST(max(value) FILTER (WHERE metric = 'wind_speed_kmh') AS DOUBLE) AS wind_speed_kmh
FROM current_weather_metrics
WHERE event_time >= TIMESTAMPTZ '2026-01-29 00:00:00+00' - INTERVAL 1 DAY
GROUP BY city
ORDER BY city
"""


# ------------------------------------------------------------- daily charts


def daily_avg_temperature_of(hourly: DataFrame) -> DataFrame:
    """Mean temperature per UTC day and city, every stored copy counting."""
    return (
        hourly.where(F.col("metric") == "temperature_c")
        .groupBy(day_of("event_time").alias("day"), "city")
        .agg(F.avg(F.col("value").cast("double")).alias("avg_temperature_c"))
        .orderBy(F.col("day").desc(), "city")
    )


def daily_avg_temperature(spark: SparkSession, base: str) -> DataFrame:
    return daily_avg_temperature_of(read_table(spark, base, "hourly_weather_metrics"))


DAILY_AVG_TEMPERATURE_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, city,
       avg(CAST(value AS DOUBLE)) AS avg_temperature_c
FROM hourly_weather_metrics
WHERE metric = 'temperature_c'
GROUP BY 1, 2
ORDER BY day DESC, city
"""


def daily_precipitation_of(hourly: DataFrame) -> DataFrame:
    """Precipitation total per UTC day and city; each stored copy adds again."""
    return (
        hourly.where(F.col("metric") == "precipitation_mm")
        .groupBy(day_of("event_time").alias("day"), "city")
        .agg(F.sum(F.col("value").cast("double")).alias("total_precipitation_mm"))
        .orderBy(F.col("day").desc(), "city")
    )


def daily_precipitation(spark: SparkSession, base: str) -> DataFrame:
    return daily_precipitation_of(read_table(spark, base, "hourly_weather_metrics"))


DAILY_PRECIPITATION_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, city,
       sum(CAST(value AS DOUBLE)) AS total_precipitation_mm
FROM hourly_weather_metrics
WHERE metric = 'precipitation_mm'
GROUP BY 1, 2
ORDER BY day DESC, city
"""


# ------------------------------------------------------------ PM2.5 trend


def pm25_trend_of(air: DataFrame, k: int = TREND_LIMIT) -> DataFrame:
    """The newest ``k`` PM2.5 rows across all cities.

    Ties on time are broken by city, then value (NaN last), so the cut-off is
    deterministic. ``orderBy().limit()`` plans as a per-partition top-k and a
    single merge of at most ``k`` rows per partition.
    """
    return (
        air.where(F.col("metric") == "pm2_5")
        .select("event_time", "city", F.col("value").cast("double").alias("pm2_5"))
        .orderBy(F.col("event_time").desc(), F.col("city").asc(), F.col("pm2_5").asc())
        .limit(k)
    )


def pm25_trend(spark: SparkSession, base: str, k: int = TREND_LIMIT) -> DataFrame:
    return pm25_trend_of(read_table(spark, base, "air_quality_metrics"), k)


def pm25_trend_top100(spark: SparkSession, base: str) -> DataFrame:
    """The trend chart cut to its 100 newest readings."""
    return pm25_trend(spark, base, k=100)


PM25_TREND_SQL = """
SELECT event_time, city, CAST(value AS DOUBLE) AS pm2_5
FROM air_quality_metrics
WHERE metric = 'pm2_5'
ORDER BY event_time DESC, city ASC, pm2_5 ASC
LIMIT 3000
"""

PM25_TREND_TOP100_SQL = PM25_TREND_SQL.replace("LIMIT 3000", "LIMIT 100")


# --------------------------------------------------------------- heat maps


def _mean_of(metric: str, name: str) -> F.Column:
    return F.avg(F.when(F.col("metric") == metric, F.col("value").cast("double"))).alias(name)


def air_quality_heatmap_of(air: DataFrame, fill_empty: bool = False) -> DataFrame:
    """Per UTC day and city, mean PM2.5 and mean ozone over all stored rows.

    One pass with conditional means: a metric filter would drop city-days that
    hold only other pollutants, which the heat map still shows. A mean with no
    rows is null, or NaN with ``fill_empty``.
    """
    out = (
        air.groupBy(day_of("event_time").alias("day"), "city")
        .agg(_mean_of("pm2_5", "avg_pm2_5"), _mean_of("ozone", "avg_ozone"))
    )
    if fill_empty:
        out = out.fillna(float("nan"), subset=["avg_pm2_5", "avg_ozone"])
    return out.orderBy(F.col("day").desc(), "city")


def air_quality_heatmap(spark: SparkSession, base: str) -> DataFrame:
    return air_quality_heatmap_of(read_table(spark, base, "air_quality_metrics"))


AIR_QUALITY_HEATMAP_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, city,
       avg(CAST(value AS DOUBLE)) FILTER (WHERE metric = 'pm2_5') AS avg_pm2_5,
       avg(CAST(value AS DOUBLE)) FILTER (WHERE metric = 'ozone') AS avg_ozone
FROM air_quality_metrics
GROUP BY 1, 2
ORDER BY day DESC, city
"""

POLLUTANTS = ("pm2_5", "pm10", "ozone", "nitrogen_dioxide", "sulphur_dioxide")


def air_quality_daily_wide_of(air: DataFrame) -> DataFrame:
    """Per UTC day and city, the mean of each of the five pollutants."""
    return air.groupBy(day_of("event_time").alias("day"), "city").agg(
        *[_mean_of(p, f"avg_{p}") for p in POLLUTANTS]
    )


def air_quality_daily_wide(spark: SparkSession, base: str) -> DataFrame:
    return air_quality_daily_wide_of(read_table(spark, base, "air_quality_metrics"))


AIR_QUALITY_DAILY_WIDE_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, city,
""" + ",\n".join(
    f"       avg(CAST(value AS DOUBLE)) FILTER (WHERE metric = '{p}') AS avg_{p}" for p in POLLUTANTS
) + """
FROM air_quality_metrics
GROUP BY 1, 2
"""


def daily_weather_summary_of(hourly: DataFrame) -> DataFrame:
    """One row per UTC day and city combining all hourly weather metrics as stored."""

    def of(metric: str) -> F.Column:
        return F.when(F.col("metric") == metric, F.col("value").cast("double"))

    return hourly.groupBy(day_of("event_time").alias("day"), "city").agg(
        F.min(of("temperature_c")).alias("min_temperature_c"),
        F.max(of("temperature_c")).alias("max_temperature_c"),
        F.avg(of("temperature_c")).alias("avg_temperature_c"),
        F.sum(of("precipitation_mm")).alias("total_precipitation_mm"),
        F.max(of("wind_speed_kmh")).alias("max_wind_speed_kmh"),
        F.avg(of("humidity_pct")).alias("avg_humidity_pct"),
        F.avg(of("surface_pressure_hpa")).alias("avg_surface_pressure_hpa"),
    )


def daily_weather_summary(spark: SparkSession, base: str) -> DataFrame:
    return daily_weather_summary_of(read_table(spark, base, "hourly_weather_metrics"))


DAILY_WEATHER_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, city,
       min(CAST(value AS DOUBLE)) FILTER (WHERE metric = 'temperature_c') AS min_temperature_c,
       max(CAST(value AS DOUBLE)) FILTER (WHERE metric = 'temperature_c') AS max_temperature_c,
       avg(CAST(value AS DOUBLE)) FILTER (WHERE metric = 'temperature_c') AS avg_temperature_c,
       sum(CAST(value AS DOUBLE)) FILTER (WHERE metric = 'precipitation_mm') AS total_precipitation_mm,
       max(CAST(value AS DOUBLE)) FILTER (WHERE metric = 'wind_speed_kmh') AS max_wind_speed_kmh,
       avg(CAST(value AS DOUBLE)) FILTER (WHERE metric = 'humidity_pct') AS avg_humidity_pct,
       avg(CAST(value AS DOUBLE)) FILTER (WHERE metric = 'surface_pressure_hpa') AS avg_surface_pressure_hpa
FROM hourly_weather_metrics
GROUP BY 1, 2
"""


# ------------------------------------------------------------------ counts


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count of each serving table, labelled by name, repeats included."""
    parts = [
        read_table(spark, base, name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in SERVING_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SERVING_TABLES
)
