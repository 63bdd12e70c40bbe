"""Flag readings that look like sensor or feed faults.

Checks run on the latest version of each reading of the hourly weather and
air-quality tables:

``not_a_number``  the value is NaN
``out_of_range``  outside the physically possible range for its metric
``sudden_jump``   differs from the same series one hour earlier by more than
                  the metric's largest plausible hourly change
``stuck_series``  the same value for at least ``STUCK_HOURS`` consecutive hours,
                  for metrics that normally vary from hour to hour

A reading gets the first flag that applies. The one-hour-earlier value is
read from the same window pass that measures run lengths: windows over
(city, metric, day) with the previous day's last hour attached as a halo, so
no task holds a whole city's readings. Runs that cross midnight are joined up from one
summary row per series and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotide.plans.readings import with_halo
from aerotide.operators.versions import latest_versions
from aerotide.sources.tables import read_table

# Physically possible range per metric (unit of the stored metric).
VALID_RANGE = {
    "temperature_c": (-90.0, 60.0),
    "humidity_pct": (0.0, 100.0),
    "wind_speed_kmh": (0.0, 410.0),
    "precipitation_mm": (0.0, 400.0),
    "surface_pressure_hpa": (300.0, 1100.0),
    "pm2_5": (0.0, 2000.0),
    "pm10": (0.0, 5000.0),
    "ozone": (0.0, 1000.0),
    "nitrogen_dioxide": (0.0, 2000.0),
    "sulphur_dioxide": (0.0, 5000.0),
}

# Largest plausible change from one hour to the next.
MAX_HOURLY_CHANGE = {
    "temperature_c": 15.0,
    "humidity_pct": 60.0,
    "wind_speed_kmh": 80.0,
    "precipitation_mm": 150.0,
    "surface_pressure_hpa": 15.0,
    "pm2_5": 400.0,
    "pm10": 800.0,
    "ozone": 200.0,
    "nitrogen_dioxide": 300.0,
    "sulphur_dioxide": 500.0,
}

# Metrics expected to change from hour to hour, and how long a flat run may last.
VARYING_METRICS = ("temperature_c", "humidity_pct", "surface_pressure_hpa", "pm2_5", "pm10", "ozone",
                   "nitrogen_dioxide")
STUCK_HOURS = 6

SERIES = ("source_table", "city", "metric")


def _hour() -> F.Column:
    return F.expr("INTERVAL 1 HOUR")


def _lookup(table: dict, metric: F.Column, pick: int | None = None) -> F.Column:
    expr = None
    for m, v in table.items():
        val = v if pick is None else v[pick]
        expr = F.when(metric == m, F.lit(val)) if expr is None else expr.when(metric == m, F.lit(val))
    return expr


def with_hour_before(df: DataFrame) -> DataFrame:
    """Each UTC day's rows (``_own``), and with them those of the last hour of the day before.

    No other reading of that day can stand one hour before one of this day.
    """
    return with_halo(df).where(F.col("_own") | (F.hour("event_time") == 23))


def _carried_runs(in_day: DataFrame) -> DataFrame:
    """Per series and day, how long the run that reaches the day's start already is.

    Works on one summary row per series and day: the length of the day's last
    run, and whether a run began within the day.
    """
    days = in_day.groupBy(*[F.col(c).alias(f"_{c}") for c in SERIES], F.col("_bucket").alias("__bucket")).agg(
        F.max("_run_id").alias("_begun"), F.max_by("_run_len", "event_time").alias("_last"))
    series = [f"_{c}" for c in SERIES]
    by_day = Window.partitionBy(*series).orderBy("__bucket")
    since = Window.partitionBy(*series, "_chain").orderBy("__bucket")
    return (days.withColumn("_chain", F.sum((F.col("_begun") > 0).cast("int")).over(by_day))
            .withColumn("_length", F.sum("_last").over(since))
            .select(*series, "__bucket", F.lag("_length").over(by_day).alias("_carried")))


def sensor_anomaly_flags_of(hourly: DataFrame, air: DataFrame) -> DataFrame:
    latest = latest_versions(hourly).withColumn("source_table", F.lit("hourly_weather_metrics")).unionByName(
        latest_versions(air).withColumn("source_table", F.lit("air_quality_metrics"))
    ).select("source_table", "city", "metric", "event_time", F.col("value").cast("double").alias("value"))

    # One window pass over (series, day) with the hour before it as halo gives
    # the value one hour earlier and the run length of equal values in the day.
    series = Window.partitionBy(*SERIES, "_bucket").orderBy("event_time")
    prev_time, prev_value = F.lag("event_time").over(series), F.lag("value").over(series)
    consecutive = prev_time == F.col("event_time") - _hour()
    step = with_hour_before(latest).select(
        "*",
        F.when(consecutive, prev_value).alias("_prev"),
        (prev_time.isNull() | ~consecutive | (prev_value != F.col("value"))).cast("int").alias("_new_run"),
    ).where("_own").withColumn("_row", F.row_number().over(series))
    # Counted from the row where the run began, in the order that the rows have already.
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    begun = F.max(F.when(F.col("_new_run") == 1, F.col("_row"))).over(so_far)
    in_day = step.select("*", F.sum("_new_run").over(so_far).alias("_run_id"), (F.col("_row") - F.coalesce(begun, F.lit(1)) + 1).alias("_run_len"))

    # A day's first run (number 0) goes on from the day before and adds its length.
    same_day = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*SERIES, "_bucket")]
    flagged = in_day.join(_carried_runs(in_day), same_day, "left").withColumn(
        "_run_len", F.col("_run_len") + F.when(F.col("_run_id") == 0, F.coalesce("_carried", F.lit(0))).otherwise(0))

    metric = F.col("metric")
    lo, hi = _lookup(VALID_RANGE, metric, 0), _lookup(VALID_RANGE, metric, 1)
    jump = F.abs(F.col("value") - F.col("_prev"))
    flag = (
        F.when(F.isnan("value"), "not_a_number")
        .when((lo.isNotNull()) & ((F.col("value") < lo) | (F.col("value") > hi)), "out_of_range")
        .when(~F.isnan("_prev") & (jump > _lookup(MAX_HOURLY_CHANGE, metric)), "sudden_jump")
        .when(metric.isin(*VARYING_METRICS) & (F.col("_run_len") >= STUCK_HOURS), "stuck_series")
    )
    detail = (
        F.when(flag == "sudden_jump", jump)
        .when(flag == "stuck_series", F.col("_run_len").cast("double"))
    )
    return flagged.select("source_table", "city", "event_time", "metric", "value", flag.alias("flag"),
                          detail.alias("detail")).where(F.col("flag").isNotNull())


def sensor_anomaly_flags(spark: SparkSession, base: str) -> DataFrame:
    """Latest readings that look like sensor or feed faults, each with its first flag."""
    return sensor_anomaly_flags_of(
        read_table(spark, base, "hourly_weather_metrics"), read_table(spark, base, "air_quality_metrics")
    )
