"""Physical-plan checks: pushdown, pruning, top-k, no Python in the hot path, one parse per message."""

import re

from pyspark.sql import functions as F

from aerotide.plans import dashboards, payloads, topics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metric_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(dashboards.daily_avg_temperature(spark, small_dir))
    assert "EqualTo(metric,temperature_c)" in plan
    assert re.search(r"ReadSchema: struct<event_time:timestamp,city:string,metric:string,value:float>", plan)


def test_trend_is_a_top_k(spark, small_dir):
    assert "TakeOrderedAndProject(limit=3000" in _plan(dashboards.pm25_trend(spark, small_dir))


def test_trailing_day_prunes_month_partitions(spark, small_dir, tmp_path):
    path = str(tmp_path / "current")
    (spark.read.parquet(f"{small_dir}/current_weather_metrics.parquet")
     .withColumn("event_month", (F.year("event_time") * 100 + F.month("event_time")).cast("int"))
     .write.partitionBy("event_month").parquet(path))
    plan = _plan(dashboards.current_kpis_of(spark.read.parquet(path), "2026-01-29 00:00:00"))
    assert re.search(r"PartitionFilters: \[[^\]]*event_month", plan)


def test_no_python_in_flatten_or_decode(spark, small_dir):
    for df in (payloads.flatten_hourly_weather(spark, small_dir), topics.decode_topic_messages(spark, small_dir)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan and "PythonUDF" not in plan


def test_each_message_parsed_once(spark, small_dir):
    plan = _plan(topics.decode_topic_messages(spark, small_dir))
    # One parse, plus the retry for bare NaN tokens inside the same expression.
    assert plan.count("parseJson") == 2
