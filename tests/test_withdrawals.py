"""A withdrawn run leaves the stores as if it had never been loaded."""

import os

import pytest
from pyspark.sql import functions as F

from aerotide.operators import messages as msg
from aerotide.plans import feeds, withdrawals
from aerotide.plans.upkeep import apply_retention, compact_lake
from aerotide.sinks.tables import table_location
from aerotide.specs import feed_specs
from aerotide.streaming.feed_tables import feed_tables, write_load
from tests.conftest import assert_same_rows, rows_of_spark
from tests.test_feeds import fresh


# Made-up messages: two runs send equal readings, one of them twice.
MESSAGES = """
select 'hourly_weather_topic' topic, 0 partition, id offset, cast('k' as binary) key, current_timestamp() timestamp, cast(to_json(named_struct(
  'event_time', concat('2025-0', 1 + id % 3, '-10T0', id % 4, ':00'), 'city', if(id % 5 = 0, '', concat('c', id % 2)), 'latitude', 1.5, 'longitude', 2.5,
  'domain', 'weather', 'metric', 'temperature_c', 'value', if(id % 3 = 0, 7.0, cast(id as double)), 'unit', 'C', 'source', 's',
  'ingested_at', '2025-04-01T00:00:00.000001+00:00', 'run_id', if(id < 12, 'bad', if(id < 30, 'good', null)))) as binary) value from range(40)
"""


@pytest.mark.parametrize("step", ["serving", "lake", "archive"])
def test_stopped_withdrawals(spark, small_dir, step):
    spec = next(s for s, _ in feeds.open_feeds(spark, small_dir, fresh()).values() if s.serving_table.startswith("hourly"))
    messages = spark.sql(MESSAGES)
    found = []
    for log in (messages, messages.where("offset >= 12")):
        tables = feed_tables(spark, spec, fresh())
        write_load(log.where("offset % 2 = 0"), "first", tables)
        write_load(log.where("offset % 2 = 1"), "second", tables)
        apply_retention(spark, tables.serving, "2025-02-10 02:00:00")
        compact_lake(spark, tables.lake, tables.archive, "2025-02-10 02:00:00")
        found.append((spec, tables))

    def stop(done):
        if done == step:
            raise feeds.Stopped(step)

    with pytest.raises(feeds.Stopped):
        withdrawals.withdraw(spark, found[0][1], "bad", stop)
    for _ in range(2):
        withdrawals.withdraw(spark, found[0][1], "bad")
        left, never_seen = (rows_of_spark(feeds.stored_rows(spark, {"hourly": one}, archive=True)) for one in found)
        assert_same_rows(left, never_seen)
        assert len(left) > 20
    write_load(messages.where("offset % 2 = 0"), "first", found[0][1])
    assert feeds.stored_rows(spark, {"hourly": found[0]}, archive=True).count() == len(left)


def test_one_lake_folder_for_each_city(spark, table_dir):
    """Folders are made one after another, so a load of many cities must not make several for each."""
    spec = next(iter(feed_specs(spark.read.parquet(f"{table_dir}/feed_metrics.parquet")).values()))
    tables = feed_tables(spark, spec, fresh())
    cities = spark.sql(MESSAGES).withColumn("value", F.expr("cast(regexp_replace(cast(value as string), '\"city\":\"[^\"]*\"', concat('\"city\":\"', offset, '\"')) as binary)"))
    write_load(cities.where("offset < 30"), "one", tables)
    folders = [path for path, _, _ in os.walk(table_location(spark, tables.lake).removeprefix("file:"))]
    assert spark.table(tables.lake).count() == 30
    assert len(folders) == 30 + 3  # the table, the load and the domain


def test_messages_of_one_file_are_read_by_many_tasks(spark, small_dir, monkeypatch):
    spec = next(iter(feed_specs(spark.read.parquet(f"{small_dir}/feed_metrics.parquet")).values()))
    tasks, classify = [], msg.classify
    monkeypatch.setattr(msg, "classify", lambda batch: tasks.append(batch.rdd.getNumPartitions()) or classify(batch))
    write_load(spark.sql(MESSAGES).coalesce(1), "one", feed_tables(spark, spec, fresh()))
    assert tasks == [int(spark.conf.get("spark.sql.shuffle.partitions"))]
