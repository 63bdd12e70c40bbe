import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from aerotide.operators import messages
from aerotide.plans import payloads as pl
from aerotide.plans import publish as pub
from aerotide.sinks import topic_log
from aerotide.specs import UnknownFeed, feed_specs
from tests.conftest import assert_matches_sql, assert_same_rows, rows_of_spark


def test_request_table(spark, table_dir):
    assert_matches_sql(pub.request_table(spark, table_dir), table_dir, pub.REQUEST_TABLE_SQL)


def test_publish_round_trip(spark, table_dir, tmp_path):
    targets = pub.PublishTargets.under(str(tmp_path / "pub"))
    counts = rows_of_spark(pub.publish_any_feed(spark, table_dir, "hourly_weather_pipeline", targets))
    log = topic_log.read_log(spark, targets.topic_log)
    decoded = messages.decode(log, topics=("hourly_weather_raw",))
    # Every flattened record comes back from the topic exactly once.
    flat = pl.flatten_hourly_weather(spark, table_dir).drop("payload_id", "time_index")
    back = decoded.selectExpr(
        "date_format(event_time, \"yyyy-MM-dd'T'HH:mm\") AS event_time", "city", "latitude", "longitude",
        "domain", "metric", "value", "unit", "source", "ingested_at", "run_id")
    flat_cmp = flat.selectExpr(
        "date_format(try_cast(regexp_replace(event_time, '^(.{16})(Z|[+-]|$)', '$1:00$2') AS timestamp), "
        "\"yyyy-MM-dd'T'HH:mm\") AS event_time",
        "city", "latitude", "longitude", "domain", "metric", "value", "unit", "source",
        "try_cast(ingested_at AS timestamp) AS ingested_at", "run_id")
    assert_same_rows(rows_of_spark(back), rows_of_spark(flat_cmp))
    # Offsets are unique per partition; keys are the city.
    assert log.groupBy("partition", "offset").count().where("count > 1").count() == 0
    assert log.where("cast(key as string) <> get_json_object(cast(value as string), '$.city')").count() == 0
    # Produced counts per run equal the records per run.
    expected = {}
    for r in flat.select("run_id").collect():
        expected[r[0]] = expected.get(r[0], 0) + 1
    got = {r[1]: r[2] for r in counts}
    for run, n in expected.items():
        assert got[run] == n
    assert all(v == 0 for k, v in got.items() if k not in expected)


def test_unknown_feed_fails(spark, small_dir, tmp_path):
    try:
        pub.publish_any_feed(spark, small_dir, "no_such_pipeline", pub.PublishTargets.under(str(tmp_path)))
    except UnknownFeed:
        return
    raise AssertionError("an unknown pipeline must fail")


def test_quarantine_written(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    targets = pub.PublishTargets.under(str(tmp_path / "q"))
    pub.publish_any_feed(spark, base, "air_quality_pipeline", targets)
    written = spark.read.parquet(targets.quarantine)
    expected = pl.payload_quarantine(spark, base).where("pipeline = 'air_quality_pipeline'")
    assert_same_rows(rows_of_spark(written), rows_of_spark(expected))
    assert pq.read_table(f"{base}/payloads.parquet").num_rows > 0


def test_custom_parser_is_checked_and_published(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    def first_cell_only(accepted, spec):
        # A made-up parser for another response shape: one record per payload.
        return accepted.select(
            F.lit("2026-01-01T00:00").alias("event_time"), "city", "latitude", "longitude",
            F.lit(spec.domain).alias("domain"), F.lit("probe").alias("metric"), F.lit(1.0).alias("value"),
            F.lit("").alias("unit"), F.lit(spec.source).alias("source"), "ingested_at", "run_id")

    targets = pub.PublishTargets.under(str(tmp_path / "custom"))
    counts = rows_of_spark(pub.publish_any_feed(spark, small_dir, "air_quality_pipeline", targets, first_cell_only))
    log = topic_log.read_log(spark, targets.topic_log)
    assert log.count() == sum(r[2] for r in counts) > 0
    assert messages.decode(log, topics=("air_quality_raw",)).where("metric = 'probe'").count() == log.count()

    def broken(accepted, spec):
        return accepted.select("city")

    try:
        pub.publish_any_feed(spark, small_dir, "air_quality_pipeline", pub.PublishTargets.under(str(tmp_path / "b")),
                             broken)
    except ValueError:
        return
    raise AssertionError("a parser with the wrong output must be refused")


def test_register_views(spark, small_dir):
    from aerotide.sources.tables import register_views
    register_views(spark, small_dir)
    assert spark.sql("SELECT count(*) FROM hourly_weather_metrics").collect()[0][0] > 0


def test_second_publish_continues_offsets(spark, small_dir, tmp_path):
    targets = pub.PublishTargets.under(str(tmp_path / "twice"))
    pub.publish_any_feed(spark, small_dir, "current_weather_pipeline", targets)
    first = topic_log.read_log(spark, targets.topic_log).agg({"offset": "max"}).collect()[0][0]
    pub.publish_any_feed(spark, small_dir, "current_weather_pipeline", targets)
    log = topic_log.read_log(spark, targets.topic_log)
    assert log.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0
    assert log.where(f"offset > {first}").count() == log.count() / 2


def test_landed_responses_in_one_file_are_read_by_several_tasks(spark, small_dir, tmp_path):
    spec = feed_specs(spark.read.parquet(f"{small_dir}/feed_metrics.parquet")).require("current_weather_pipeline")
    # Made-up responses: the temperature counts them.
    landed = spark.range(40, numPartitions=1).selectExpr(
        "id AS payload_id", "'current_weather_pipeline' AS pipeline", "'r1' AS run_id", "id AS location_id", "concat('c', id % 2) AS city",
        "1D AS latitude", "2D AS longitude", "'2026-01-01T00:00:00Z' AS ingested_at", "200 AS http_status",
        """concat('{"current": {"time": "2026-01-01T00:00", "temperature_2m": ', id, '}}') AS body""")
    targets = pub.PublishTargets.under(str(tmp_path / "pub"))
    assert rows_of_spark(pub.publish_feed(spark, landed, spec, targets)) == [("current_weather_pipeline", "r1", 40)]
    log = topic_log.read_log(spark, targets.topic_log)
    assert log.select(F.input_file_name()).distinct().count() > 1
    sent = messages.decode(log, topics=(spec.topic,)).orderBy("offset").select("city", "value").collect()
    for city in (0, 1):  # in the order in which they landed
        assert [r.value for r in sent if r.city == f"c{city}"] == list(range(city, 40, 2))
