"""Load-monitoring and data-quality queries over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotide.functions import day_of, month_key, normalize_city
from aerotide.operators.versions import by_reading
from aerotide.sources.tables import LONG_FORMAT_TABLES, SERVING_TABLES, read_table

READING = ("city", "event_time", "metric")
HOUR_SECONDS = 3600.0

# Share of a table's rows above which a city counts as a heavy hitter.
HEAVY_HITTER_SHARE = 0.05


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _utc(col: str) -> str:
    return f"timezone('UTC', {col})"


# ----------------------------------------------------- duplicate readings


def _digest(columns) -> F.Column:
    """A 64-bit hash of the columns' values; a null differs from an absent column."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def duplicate_report_of(name: str, table: DataFrame) -> DataFrame:
    """Rows, distinct readings, exact duplicate rows and the most copies of one reading.

    Whole rows are counted per distinct row (NaN equals NaN and null equals
    null), then per reading, after one exchange for both. Only the time travels
    as it is. Of readings at one time the 64-bit hash of city and metric tells
    them apart, and of one reading's rows that of their other columns.
    """
    series = [c for c in READING if c != "event_time"]
    slim = table.select("event_time", _digest(series).alias("_series"), _digest([c for c in table.columns if c not in READING]).alias("_rest"))
    reading = ("event_time", "_series")
    per_row = by_reading(slim, reading).groupBy(*reading, "_rest").agg(F.count(F.lit(1)).alias("_n"))
    per_reading = per_row.groupBy(*reading).agg(F.sum("_n").alias("_copies"), F.count(F.lit(1)).alias("_rows"))
    return per_reading.agg(
        F.sum("_copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("reading_count"),
        (F.sum("_copies") - F.sum("_rows")).cast("bigint").alias("exact_duplicates"),
        F.max("_copies").cast("bigint").alias("max_copies"),
    ).select(F.lit(name).alias("table_name"), "*")


def duplicate_reading_report(spark: SparkSession, base: str) -> DataFrame:
    """Per long-format table: rows, distinct readings, exact duplicate rows, most copies of a reading."""
    return _union([duplicate_report_of(t, read_table(spark, base, t)) for t in LONG_FORMAT_TABLES])


def _dup_sql(t: str, cols: str) -> str:
    return f"""
SELECT '{t}' AS table_name, sum(copies) AS row_count, count(*) AS reading_count,
       sum(copies) - sum(rows) AS exact_duplicates, max(copies) AS max_copies
FROM (SELECT city, event_time, metric, sum(n) AS copies, count(*) AS rows
      FROM (SELECT {cols}, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY city, event_time, metric)"""


_SERVING_COLS = "event_time, city, latitude, longitude, domain, metric, value, unit, source, ingested_at"

DUPLICATE_READING_REPORT_SQL = "\nUNION ALL\n".join(
    _dup_sql(t, _SERVING_COLS + (", run_id" if t == "hourly_weather_lake" else "")) for t in LONG_FORMAT_TABLES
)


# ------------------------------------------------------------- freshness


def feed_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Per serving table and city: newest ingest and event times, and rows."""
    parts = [
        read_table(spark, base, t).groupBy("city").agg(
            F.max("ingested_at").alias("last_ingested_at"),
            F.max("event_time").alias("last_event_time"),
            F.count(F.lit(1)).alias("row_count"),
        ).select(F.lit(t).alias("table_name"), "city", "last_ingested_at", "last_event_time", "row_count")
        for t in SERVING_TABLES
    ]
    return _union(parts)


FEED_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, city, max(ingested_at) AS last_ingested_at, max(event_time) AS last_event_time, "
    f"count(*) AS row_count FROM {t} GROUP BY city" for t in SERVING_TABLES
)


def serving_month_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Per serving table and month: rows and the time range they cover."""
    parts = [
        read_table(spark, base, t).groupBy(month_key(F.col("event_time")).alias("event_month")).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("event_time").alias("min_event_time"),
            F.max("event_time").alias("max_event_time"),
        ).select(F.lit(t).alias("table_name"), "event_month", "row_count", "min_event_time", "max_event_time")
        for t in SERVING_TABLES
    ]
    return _union(parts)


SERVING_MONTH_PARTITIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(year({_utc('event_time')}) * 100 + month({_utc('event_time')}) AS INTEGER) "
    f"AS event_month, count(*) AS row_count, min(event_time) AS min_event_time, max(event_time) AS max_event_time "
    f"FROM {t} GROUP BY 2" for t in SERVING_TABLES
)


# ---------------------------------------------------------- missing hours


def missing_hours_report_of(hourly: DataFrame) -> DataFrame:
    """City-days where a metric has fewer than 24 distinct hours with a (non-NaN) value."""
    per_hour = hourly.groupBy("city", day_of("event_time").alias("day"), "metric", "event_time").agg(
        F.max((~F.isnan("value")).cast("int")).alias("_has")
    )
    return (
        per_hour.groupBy("city", "day", "metric")
        .agg(F.sum("_has").cast("bigint").alias("hours_present"))
        .where(F.col("hours_present") < 24)
        .withColumn("missing_hours", (F.lit(24) - F.col("hours_present")).cast("bigint"))
    )


def missing_hours_report(spark: SparkSession, base: str) -> DataFrame:
    return missing_hours_report_of(read_table(spark, base, "hourly_weather_metrics"))


MISSING_HOURS_REPORT_SQL = f"""
SELECT city, day, metric, hours_present, 24 - hours_present AS missing_hours FROM (
  SELECT city, CAST({_utc('event_time')} AS DATE) AS day, metric,
    count(DISTINCT CASE WHEN lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan') THEN event_time END) AS hours_present
  FROM hourly_weather_metrics GROUP BY 1, 2, 3) WHERE hours_present < 24
"""


# ----------------------------------------------------------- city names


def city_name_variants_of(hourly: DataFrame) -> DataFrame:
    """Raw city spellings that collide after NFC, trimming and lower-casing.

    Rows are counted per raw spelling first (a partial aggregate), so the
    Python normalisation runs once per distinct name, not per row.
    """
    per_name = hourly.groupBy("city").agg(F.count(F.lit(1)).alias("row_count"))
    named = per_name.withColumn("normalized_city", normalize_city(F.col("city")))
    spellings = Window.partitionBy("normalized_city")
    return (
        named.withColumn("variants", F.count(F.lit(1)).over(spellings))
        .where(F.col("variants") >= 2)
        .select("normalized_city", "city", "row_count", F.col("variants").cast("bigint"))
    )


def city_name_variants(spark: SparkSession, base: str) -> DataFrame:
    return city_name_variants_of(read_table(spark, base, "hourly_weather_metrics"))


# ------------------------------------------------------------ lake runs


def ingest_lag_by_run_of(lake: DataFrame) -> DataFrame:
    """Per lake run: rows, ingest window, forecast rows, largest lag and distinct cities."""
    lag_hours = (F.unix_micros("ingested_at") - F.unix_micros("event_time")) / F.lit(3_600_000_000.0)
    per_city = lake.groupBy("run_id", "city").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("ingested_at").alias("_first"),
        F.max("ingested_at").alias("_last"),
        F.count(F.when(F.col("event_time") > F.col("ingested_at"), True)).alias("_fc"),
        F.max(F.when(F.col("event_time") <= F.col("ingested_at"), lag_hours)).alias("_lag"),
    )
    return per_city.groupBy("run_id").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.min("_first").alias("first_ingested_at"),
        F.max("_last").alias("last_ingested_at"),
        F.sum("_fc").cast("bigint").alias("forecast_rows"),
        F.max("_lag").cast("double").alias("max_lag_hours"),
        F.count(F.lit(1)).cast("bigint").alias("cities"),
    )


def ingest_lag_by_run(spark: SparkSession, base: str) -> DataFrame:
    return ingest_lag_by_run_of(read_table(spark, base, "hourly_weather_lake"))


INGEST_LAG_BY_RUN_SQL = """
SELECT run_id, count(*) AS row_count, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
  count(*) FILTER (WHERE event_time > ingested_at) AS forecast_rows,
  max((epoch_us(ingested_at) - epoch_us(event_time)) / 3600000000.0) FILTER (WHERE event_time <= ingested_at)
    AS max_lag_hours,
  count(DISTINCT city) AS cities
FROM hourly_weather_lake GROUP BY run_id
"""


def sink_consistency_check_of(serving: DataFrame, lake: DataFrame) -> DataFrame:
    """City-days whose serving and lake row counts differ (a missing side counts 0)."""
    s = serving.groupBy("city", day_of("event_time").alias("day")).agg(F.count(F.lit(1)).alias("serving_rows"))
    lk = lake.groupBy("city", day_of("event_time").alias("day")).agg(F.count(F.lit(1)).alias("lake_rows"))
    both = s.join(lk, ["city", "day"], "full").select(
        "city", "day",
        F.coalesce("serving_rows", F.lit(0)).cast("bigint").alias("serving_rows"),
        F.coalesce("lake_rows", F.lit(0)).cast("bigint").alias("lake_rows"),
    )
    return both.where(F.col("serving_rows") != F.col("lake_rows"))


def sink_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    return sink_consistency_check_of(
        read_table(spark, base, "hourly_weather_metrics"), read_table(spark, base, "hourly_weather_lake")
    )


SINK_CONSISTENCY_CHECK_SQL = f"""
WITH s AS (SELECT city, CAST({_utc('event_time')} AS DATE) AS day, count(*) AS n FROM hourly_weather_metrics GROUP BY 1, 2),
l AS (SELECT city, CAST({_utc('event_time')} AS DATE) AS day, count(*) AS n FROM hourly_weather_lake GROUP BY 1, 2)
SELECT coalesce(s.city, l.city) AS city, coalesce(s.day, l.day) AS day,
  coalesce(s.n, 0) AS serving_rows, coalesce(l.n, 0) AS lake_rows
FROM s FULL JOIN l ON s.city = l.city AND s.day = l.day
WHERE coalesce(s.n, 0) <> coalesce(l.n, 0)
"""


# ------------------------------------------------------------ estimates


def approx_distinct_readings_daily_of(hourly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact rows and an HyperLogLog estimate of distinct readings.

    The sketch is merged map-side, so memory per day is fixed by ``rsd``
    (about 1% standard error by default) however many rows a day holds.
    """
    reading = F.xxhash64("city", "event_time", "metric")
    return hourly.groupBy(day_of("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(reading, rsd).cast("bigint").alias("distinct_readings"),
    )


def approx_distinct_readings_daily(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_readings_daily_of(read_table(spark, base, "hourly_weather_metrics"))


def approx_heavy_hitter_cities_of(hourly: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Cities holding at least ``share`` of the rows, with their row counts.

    Counting per city is one partial aggregate whose output has one row per
    city, so the counts are exact at no more cost than a sketch. The table
    total is a one-row aggregate of those counts, joined back by a constant
    key as a broadcast of a single row.
    """
    per_city = hourly.groupBy("city").agg(F.count(F.lit(1)).alias("estimated_rows"))
    total = per_city.agg(F.sum("estimated_rows").alias("_total")).withColumn("_k", F.lit(1))
    return (
        per_city.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .where(F.col("estimated_rows") >= F.lit(share) * F.col("_total"))
        .select("city", F.col("estimated_rows").cast("bigint"))
    )


def approx_heavy_hitter_cities(spark: SparkSession, base: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    return approx_heavy_hitter_cities_of(read_table(spark, base, "hourly_weather_metrics"), share)


def approx_pm25_quantiles_of(air: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per city and day: exact count and approximate p50, p90, p99 of PM2.5.

    ``percentile_approx`` keeps a bounded quantile summary per group that is
    merged map-side; with the default accuracy its rank error is at most
    n / 10000.
    """
    pm = air.where((F.col("metric") == "pm2_5") & ~F.isnan("value")).select(
        "city", day_of("event_time").alias("day"), F.col("value").cast("double").alias("value")
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return pm.groupBy("city", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "city", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_pm25_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx_pm25_quantiles_of(read_table(spark, base, "air_quality_metrics"))


CITY_NAME_VARIANTS_SQL = r"""
WITH n AS (
  SELECT city, count(*) AS row_count,
         lower(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g')) AS normalized_city
  FROM hourly_weather_metrics GROUP BY city)
SELECT normalized_city, city, row_count, variants FROM (
  SELECT *, count(*) OVER (PARTITION BY normalized_city) AS variants FROM n) WHERE variants >= 2
"""
