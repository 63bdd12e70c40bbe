from pyspark.sql import functions as F

from aerotide.plans import readings as r
from aerotide.sinks import latest_table
from tests.conftest import assert_same_rows, rows_of_spark


def _expected(spark, base):
    s = spark.read.parquet(f"{base}/hourly_weather_metrics.parquet").select(
        "city", "event_time", "metric", "value", "unit", "ingested_at", F.lit("serving").alias("src"),
        F.lit(1).alias("held"))
    lk = r.lake_in_serving_form(spark.read.parquet(f"{base}/hourly_weather_lake.parquet")).select(
        "*", F.lit("lake").alias("src"), F.lit(0).alias("held"))
    both = s.unionByName(lk)
    best = both.groupBy("city", "event_time", "metric").agg(
        F.max(F.struct("ingested_at", "value", "held", "unit", "src")).alias("b"))
    return best.select("city", "event_time", "metric", "b.value", "b.unit", "b.ingested_at", "b.src")


def test_upsert_latest_readings(spark, table_dir, tmp_path):
    path = str(tmp_path / "latest")
    got = r.upsert_latest_readings(spark, table_dir, path)
    assert_same_rows(rows_of_spark(got), rows_of_spark(_expected(spark, table_dir)))
    before = rows_of_spark(latest_table.read(spark, path))
    lake = r.lake_in_serving_form(spark.read.parquet(f"{table_dir}/hourly_weather_lake.parquet"))
    latest_table.upsert(spark, path, lake, "lake")
    assert_same_rows(rows_of_spark(latest_table.read(spark, path)), before)
