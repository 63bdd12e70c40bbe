import uuid

from pyspark.sql import functions as F

from aerotide.plans import upkeep
from aerotide.session import work_database
from tests.conftest import assert_same_rows, rows_of_spark


def test_retention_keeps_exactly_newer_rows(spark, table_dir):
    name = f"{work_database(spark)}.ret_{uuid.uuid4().hex[:8]}"
    src = spark.read.parquet(f"{table_dir}/hourly_weather_metrics.parquet")
    upkeep.create_month_partitioned(spark, name, src)
    before = {s["event_month"] for s in upkeep.partitions(spark, name)}
    upkeep.apply_retention(spark, name, "2025-07-15 00:00:00")
    after = {s["event_month"] for s in upkeep.partitions(spark, name)}
    assert min(after) == "202507" and all(m >= "202507" for m in after)
    assert after == {m for m in before if m >= "202507"}
    expected = src.where(F.col("event_time") >= F.lit("2025-07-15 00:00:00").cast("timestamp")).withColumn(
        "event_month", (F.year("event_time") * 100 + F.month("event_time")).cast("int"))
    assert_same_rows(rows_of_spark(spark.table(name)), rows_of_spark(expected))


def test_compaction_moves_without_loss(spark, table_dir):
    db = work_database(spark)
    tag = uuid.uuid4().hex[:8]
    live, archive = f"{db}.live_{tag}", f"{db}.arch_{tag}"
    lake = spark.read.parquet(f"{table_dir}/hourly_weather_lake.parquet")
    upkeep.create_lake_table(spark, live, lake)
    upkeep.create_lake_table(spark, archive, lake.limit(0))
    cutoff = "2025-10-01 00:00:00"
    upkeep.compact_lake(spark, live, archive, cutoff, rows_per_file=500)
    bound = F.lit(cutoff).cast("timestamp")
    cols = lake.columns
    assert_same_rows(rows_of_spark(spark.table(archive).select(*cols)), rows_of_spark(lake.where(F.col("event_time") < bound)))
    assert_same_rows(rows_of_spark(spark.table(live).select(*cols)), rows_of_spark(lake.where(F.col("event_time") >= bound)))
    assert_same_rows(rows_of_spark(upkeep.lake_view(spark, live, archive, cutoff).select(*cols)), rows_of_spark(lake))
    per_file = spark.table(archive).groupBy(F.input_file_name()).count().agg(F.max("count")).collect()[0][0]
    assert per_file <= 500


def test_small_lake_has_several_writers(spark):
    name = f"{work_database(spark)}.many_{uuid.uuid4().hex[:8]}"
    rows = spark.range(60).select(F.format_string("City %d", "id").alias("city"), F.lit("weather").alias("domain"),
                                  F.timestamp_seconds("id").alias("event_time"))
    upkeep.create_lake_table(spark, name, rows)
    assert spark.table(name).count() == 60
    assert len({f.rsplit("/", 1)[1].split("-")[1] for f in spark.table(name).inputFiles()}) > 1
