"""Inputs that the supplied tables rarely hold, built row by row."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from aerotide.operators import flatten
from aerotide.operators.components import connected_components, with_more_edges
from aerotide.operators.json_values import is_nan_token, parse_json_text
from aerotide.plans import upkeep
from aerotide.plans.anomalies import sensor_anomaly_flags_of
from aerotide.plans.locations import location_duplicate_groups_of
from aerotide.plans.payloads import payload_quarantine_of
from aerotide.plans.readings import hourly_gap_fill_of, hourly_weather_wide_of
from aerotide.sinks.topic_log import publish, read_log
from tests.conftest import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def split_log_dir(spark, small_dir, tmp_path_factory):
    """The small tables, with the topic log stored as a folder of several files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in os.listdir(small_dir):
        if name != "topic_messages.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(folder, name))
    spark.read.parquet(small_dir + "/topic_messages.parquet").repartition(5).write.parquet(folder + "/topic_messages.parquet")
    return folder


def test_long_shuffled_chain_is_one_component(spark):
    ids = random.Random(1).sample(range(10_000), 300)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(20_000, 20_001)], "src long, dst long")
    vertices = edges.select(F.col("src").alias("id")).union(edges.select("dst")).union(spark.range(30_000, 30_001))
    found = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert {found[i] for i in ids} == {min(ids)}
    assert found[20_001] == 20_000 and found[30_000] == 30_000


def test_more_edges_join_known_components(spark):
    rng = random.Random(2)
    pairs = [(rng.randrange(90), rng.randrange(90)) for _ in range(60)]
    first, more, every = (spark.createDataFrame(p, "src long, dst long") for p in (pairs[:40], pairs[40:], pairs))
    ends = lambda edges: edges.select(F.col("src").alias("id")).union(edges.select("dst"))
    known = connected_components(ends(first), first)
    assert_same_rows(rows_of_spark(with_more_edges(known, more)), rows_of_spark(connected_components(ends(every), every)))
    assert_same_rows(rows_of_spark(with_more_edges(known, more.limit(0))), rows_of_spark(known))


def test_text_after_a_json_value_is_rejected(spark):
    texts = ['{"a": 1}', '{"a": 1} trailing', '{"a": 1}{"b": 2}', '{"a": 1}, "b": 2', '{"a": NaN}', '[1]', '{', '', None, ' {} ']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    valid = {r.i for r in rows.where(parse_json_text(F.col("t")).isNotNull()).collect()}
    assert valid == {0, 4, 5, 9}


def test_nan_tokens_are_told_from_text(spark):
    text = '{"a": NaN, "b": "x: NaN, \\"y", "c": "", "d": [NaN]}'
    parsed = parse_json_text(F.col("t"))
    row = spark.createDataFrame([(text,), ('{"a": "b"NaN}',)], "t string").select(
        F.try_variant_get(parsed, "$.b", "string").alias("b"), F.try_variant_get(parsed, "$.c", "string").alias("c"),
        is_nan_token(F.try_variant_get(parsed, "$.a", "variant")).alias("a"),
        is_nan_token(F.try_variant_get(parsed, "$.d[0]", "variant")).alias("d")).collect()
    assert tuple(row[0]) == ('x: NaN, "y', "", True, True)
    assert row[1].b is None and not row[1].a


def test_flat_series_count_over_midnights(spark):
    start = dt.datetime(2025, 1, 1, 5)
    rows = [(start + dt.timedelta(hours=h), *reading(0, 0, value=1.0 if h < 72 else 2.0)[1:]) for h in range(80)]
    flags = sensor_anomaly_flags_of(spark.createDataFrame(rows, SERVING), spark.createDataFrame([], SERVING))
    found = [int(r.detail) for r in flags.orderBy("event_time").collect()]
    assert found == [*range(6, 73), 6, 7, 8]


def test_many_entries_of_one_place_form_one_group(spark):
    entries = spark.range(1000).selectExpr("id as location_id", "'Orvessa' as city", "36.0D as latitude", "52.0D as longitude")
    found = location_duplicate_groups_of(entries).collect()
    assert len(found) == 1000 and {(r.group_id, r.group_size) for r in found} == {(0, 1000)}


def test_failed_fetches_of_pipelines_without_a_spec_are_reported(spark, small_dir):
    payloads = spark.read.parquet(small_dir + "/payloads.parquet").limit(1)
    rows = [payloads.withColumns({"pipeline": F.lit("new_pipeline"), "http_status": F.lit(status), "body": F.lit(body), "payload_id": F.lit(i).cast("long")})
            for i, (status, body) in enumerate([(500, "{}"), (200, "{}"), (200, "oops")])]
    found = payload_quarantine_of(rows[0].union(rows[1]).union(rows[2]), spark.read.parquet(small_dir + "/feed_metrics.parquet"))
    assert sorted((r.payload_id, r.reason) for r in found.collect()) == [(0, "http_status"), (2, "not_json")]


def reading(hour, minute, metric="temperature_c", value=1.0):
    at = dt.datetime(2025, 1, 1, hour, minute)
    return (at, "x", 1.0, 1.0, "weather", metric, value, "", "s", at)


SERVING = ("event_time timestamp, city string, latitude float, longitude float, domain string, metric string, "
           "value float, unit string, source string, ingested_at timestamp")


def test_readings_off_the_hour_have_nothing_to_fill(spark):
    assert hourly_gap_fill_of(spark.createDataFrame([reading(10, 30)], SERVING)).collect() == []
    late = spark.createDataFrame([reading(23, 30), (dt.datetime(2025, 1, 2, 1, 30), *reading(0, 0)[1:])], SERVING)
    assert [r.event_time.hour for r in hourly_gap_fill_of(late).orderBy("event_time").collect()] == [0, 1]


def test_hours_with_only_other_metrics_appear_in_the_wide_table(spark):
    rows = hourly_weather_wide_of(spark.createDataFrame([reading(1, 0, "soil_moisture"), reading(2, 0)], SERVING)).orderBy("event_time").collect()
    assert [r.temperature_c for r in rows] == [None, 1.0]


def test_offsets_stay_unique_after_an_unfinished_append(spark, tmp_path):
    log = str(tmp_path / "log")
    some = spark.createDataFrame([(b"k", b"v")] * 4, "key binary, value binary")
    publish(spark, some, "t", log)
    # An append that stored its messages but stopped before its mark.
    read_log(spark, log).withColumn("offset", F.col("offset") + 1_000_000).write.mode("append").parquet(log)
    publish(spark, some, "t", log)
    offsets = [r.offset for r in read_log(spark, log).collect()]
    assert len(offsets) == 12 == len(set(offsets))


def test_compaction_of_a_lake_partitioned_by_load(spark):
    name = uuid.uuid4().hex[:8]
    old, new = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    rows = [(old, "a", "w", "l1", 1.0), (new, "a", "w", "l1", 2.0), (old, "a", "w", "l2", 3.0), (new, "", "w", "l3", 4.0), (old, "", "w", "l3", 5.0)]
    lake = spark.createDataFrame(rows, "event_time timestamp, city string, domain string, load_id string, value double")
    for table, content in ((f"live_{name}", lake), (f"archive_{name}", lake.limit(0))):
        content.write.partitionBy("city", "domain", "load_id").saveAsTable(table)
    # A run that stopped after it had copied old rows into the archive.
    lake.where("event_time < '2025-03-01'").select(*spark.table(f"archive_{name}").columns).write.insertInto(f"archive_{name}")
    upkeep.compact_lake(spark, f"live_{name}", f"archive_{name}", "2025-03-01")
    assert sorted(r.value for r in spark.table(f"live_{name}").collect()) == [2.0, 4.0]
    assert sorted(r.value for r in spark.table(f"archive_{name}").collect()) == [1.0, 3.0, 5.0]
    upkeep.compact_lake(spark, f"live_{name}", f"archive_{name}", "2025-07-01")
    assert spark.table(f"live_{name}").isEmpty()
    assert sorted(r.value for r in spark.table(f"archive_{name}").collect()) == [1.0, 2.0, 3.0, 4.0, 5.0]
