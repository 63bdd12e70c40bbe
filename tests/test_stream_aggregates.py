"""Streaming aggregates equal the same aggregates computed in batch over the decoded log."""

from pyspark.sql import functions as F

from aerotide.operators import messages
from aerotide.plans import topics
from aerotide.streaming import aggregates as agg
from aerotide.streaming.merge import MergedAggregate, merge_batch, partial_schema, read_result
from tests.conftest import assert_same_rows, rows_of_spark


def _decoded(spark, base):
    return topics.decode_topic_messages(spark, base)


def _f(c="value"):
    return F.col(c).cast("float").cast("double")


def test_daily_temperature_heatmap_and_kpis(spark, table_dir):
    d = _decoded(spark, table_dir)
    t = d.where("topic = 'hourly_weather_raw' AND metric = 'temperature_c'")
    expected = t.groupBy(F.to_date("event_time").alias("day"), "city").agg(F.avg(_f()).alias("a"))
    assert_same_rows(rows_of_spark(agg.stream_daily_avg_temperature(spark, table_dir)), rows_of_spark(expected))

    a = d.where("topic = 'air_quality_raw'")
    expected = a.groupBy(F.to_date("event_time").alias("day"), "city").agg(
        F.avg(F.when(F.col("metric") == "pm2_5", _f())), F.avg(F.when(F.col("metric") == "ozone", _f())))
    assert_same_rows(rows_of_spark(agg.stream_air_quality_heatmap(spark, table_dir)), rows_of_spark(expected))

    c = d.where("topic = 'current_weather_raw'").where(
        F.col("event_time") >= F.lit("2026-02-01 00:00:00").cast("timestamp") - F.expr("INTERVAL 1 DAY"))
    expected = c.groupBy("city").agg(*[F.max(F.when(F.col("metric") == m, _f())) for m in
                                       ("temperature_c", "humidity_pct", "wind_speed_kmh")])
    assert_same_rows(rows_of_spark(agg.stream_current_kpis(spark, table_dir)), rows_of_spark(expected))


def test_counts_and_quarantine(spark, table_dir):
    log = spark.read.parquet(f"{table_dir}/topic_messages.parquet")
    fm = spark.read.parquet(f"{table_dir}/feed_metrics.parquet")
    from aerotide.specs import topic_pipelines
    expected = topics.run_counts_of(_decoded(spark, table_dir), topic_pipelines(fm))
    assert_same_rows(rows_of_spark(agg.stream_run_counts(spark, table_dir)), rows_of_spark(expected))

    c = messages.classify(messages.feed_messages(log))
    expected = c.groupBy("topic").agg(F.count(F.when(F.col("reason").isNull(), 1)),
                                      F.count(F.when(F.col("reason").isNotNull(), 1)))
    assert_same_rows(rows_of_spark(agg.stream_table_counts(spark, table_dir)), rows_of_spark(expected))

    expected = messages.quarantine(log, keep_raw=True)
    assert_same_rows(rows_of_spark(agg.stream_message_quarantine(spark, table_dir)), rows_of_spark(expected))


def test_late_arrivals_and_latest(spark, table_dir):
    d = _decoded(spark, table_dir)
    lag = (F.unix_micros("ingested_at") - F.unix_micros("event_time")) / F.lit(3_600_000_000.0)
    expected = d.withColumn("_lag", lag).groupBy("topic", F.to_date("ingested_at")).agg(
        F.count(F.lit(1)), F.count(F.when(F.col("_lag") > 24, 1)),
        F.count(F.when(F.col("event_time") > F.col("ingested_at"), 1)), F.max("_lag"))
    assert_same_rows(rows_of_spark(agg.stream_late_arrivals(spark, table_dir)), rows_of_spark(expected))

    r = d.where("topic IN ('hourly_weather_raw', 'air_quality_raw')")
    expected = r.groupBy("city", "event_time", "metric").agg(
        F.max(F.struct("ingested_at", "value", "unit", "run_id")).alias("b"), F.count(F.lit(1)).alias("n")
    ).select("city", "event_time", "metric", "b.value", "b.unit", "b.ingested_at", "b.run_id", "n")
    assert_same_rows(rows_of_spark(agg.stream_latest_readings(spark, table_dir)), rows_of_spark(expected))


def test_merge_is_idempotent_per_batch(spark, tmp_path):
    spec = MergedAggregate(keys=("k", "p"), partition="p",
                           partials={"s": (F.col("v"), "sum"), "n": (F.lit(1).cast("bigint"), "sum")},
                           finish=lambda t: t.select("k", "p", "s", "n"))
    b0 = spark.createDataFrame([(1, 1, 1.0), (1, 1, 2.0), (2, 2, 5.0)], "k int, p int, v double")
    b1 = spark.createDataFrame([(1, 1, 4.0), (3, 3, 1.0)], "k int, p int, v double")
    path = str(tmp_path / "t")
    merge_batch(spark, b0, 0, path, spec)
    merge_batch(spark, b1, 1, path, spec)
    merge_batch(spark, b1, 1, path, spec)  # a re-run of batch 1 changes nothing
    got = read_result(spark, path, spec, partial_schema(spark, b0, spec))
    assert sorted(rows_of_spark(got)) == [(1, 1, 7.0, 3), (2, 2, 5.0, 1), (3, 3, 1.0, 1)]


def test_restart_counts_nothing_twice(spark, small_dir, tmp_path):
    from aerotide.sources.topic import topic_stream

    topics_ = ("hourly_weather_raw",)
    spec = MergedAggregate(keys=("topic",), partition="topic",
                           partials={"n": (F.lit(1).cast("bigint"), "sum")},
                           finish=lambda t: t.select("topic", "n"))

    def prepare(batch):
        return messages.decode(batch, topics=topics_)

    from aerotide.streaming.merge import run_merged
    log_dir = str(tmp_path / "log")
    log = spark.read.parquet(f"{small_dir}/topic_messages.parquet")
    log.where("partition < 2").coalesce(1).write.parquet(log_dir)
    path, cp = str(tmp_path / "res"), str(tmp_path / "cp")
    run_merged(spark, topic_stream(spark, log_dir, topics_), prepare, spec, path, cp)
    log.where("partition >= 2").coalesce(1).write.mode("append").parquet(log_dir)
    run_merged(spark, topic_stream(spark, log_dir, topics_), prepare, spec, path, cp)
    run_merged(spark, topic_stream(spark, log_dir, topics_), prepare, spec, path, cp)
    sample = prepare(spark.createDataFrame([], log.schema))
    got = rows_of_spark(read_result(spark, path, spec, partial_schema(spark, sample, spec)))
    assert got == [("hourly_weather_raw", messages.decode(log, topics=topics_).count())]


def test_stream_hourly_weather_wide(spark, table_dir):
    from aerotide.plans.readings import hourly_weather_wide_of

    d = _decoded(spark, table_dir).where("topic = 'hourly_weather_raw'").withColumn("value", _f())
    expected = hourly_weather_wide_of(d)
    assert_same_rows(rows_of_spark(agg.stream_hourly_weather_wide(spark, table_dir)), rows_of_spark(expected))
