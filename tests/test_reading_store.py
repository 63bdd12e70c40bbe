"""Stored serving tables hold every row, take appends and spare later jobs an exchange."""

import os

from aerotide.operators.versions import latest_versions_with_counts
from aerotide.plans import reading_store
from aerotide.session import work_database
from aerotide.sources.tables import read_table
from tests.conftest import assert_matches_sql, assert_same_rows, rows_of_spark


def test_all_rows_stored(spark, table_dir):
    assert_matches_sql(reading_store.store_readings_in_key_order(spark, table_dir), table_dir, reading_store.STORED_READINGS_SQL)


def test_appends_and_latest_versions(spark, small_dir):
    hourly = read_table(spark, small_dir, "hourly_weather_metrics")
    table = f"{work_database(spark)}.hourly_in_two_appends"
    reading_store.append_in_key_order(hourly.where("city < 'M'"), table)
    before = set(spark.table(table).inputFiles())
    times = {f: os.stat(f.removeprefix("file:")).st_mtime_ns for f in map(str, before) if "%" not in f}
    reading_store.append_in_key_order(hourly.where("city >= 'M'"), table)
    assert before < set(spark.table(table).inputFiles())
    assert all(os.stat(f.removeprefix("file:")).st_mtime_ns == t for f, t in times.items())
    latest = latest_versions_with_counts(spark.table(table))
    assert "Exchange" not in latest._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(rows_of_spark(latest), rows_of_spark(latest_versions_with_counts(hourly)))
