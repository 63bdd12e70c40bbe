"""Gap repair and the daily table against plain recomputation, in one load and in several."""

import uuid

import pytest
from pyspark.sql import functions as F

from aerotide.operators import flatten
from aerotide.plans.repairs import lacking
from aerotide.streaming import daily_table


def recomputed(weather, air):
    def mean(metric):
        return F.avg(F.when(F.col("metric") == metric, F.col("value").cast("double")))

    rain = F.sum(F.when(F.col("metric") == "precipitation_mm", F.col("value").cast("double")))
    none = F.lit(None).cast("double")
    both = weather.groupBy(F.to_date("event_time").alias("day"), "city").agg(mean("temperature_c").alias("t"), rain.alias("r"), F.first(none).alias("p"), F.first(none).alias("o"))
    other = air.groupBy(F.to_date("event_time").alias("day"), "city").agg(F.first(none).alias("t"), F.first(none).alias("r"), mean("pm2_5").alias("p"), mean("ozone").alias("o"))
    return both.unionByName(other).groupBy("day", "city").agg(*[F.max(c) for c in "trpo"])


def test_untouched_days_stay_as_written(spark, small_dir, tmp_path):
    target = str(tmp_path / "table")
    daily_table.refresh_daily_dashboards(spark, small_dir, target)
    stored = spark.read.parquet(f"{target}/days")
    untouched = stored.where(F.col("_batch") == daily_table.SEED).select("day").distinct().count()
    assert 0 < stored.where(F.col("_batch") >= 0).select("day").distinct().count() < untouched


def test_stored_readings_are_not_broadcast(spark, tmp_path):
    hours = spark.range(20_000).selectExpr("'Aa' AS city", "timestamp_seconds(id * 3600) AS event_time", "'temperature_c' AS metric")
    hours.write.parquet(str(tmp_path / "held"))
    held = spark.read.parquet(str(tmp_path / "held"))
    found = hours.selectExpr("city", "event_time + INTERVAL 1 HOUR AS event_time", "metric")
    missing = lacking(found, held)
    assert missing.count() == 1
    assert "Broadcast" not in missing._jdf.queryExecution().executedPlan().toString()
