import math
import unicodedata

import pyarrow.parquet as pq

from aerotide.plans import monitoring as m
from tests.conftest import assert_matches_sql, assert_same_rows, duck_for, exchanges_by_key, rows_of_spark


def test_sql_backed(spark, table_dir):
    assert_matches_sql(m.duplicate_reading_report(spark, table_dir), table_dir, m.DUPLICATE_READING_REPORT_SQL)
    assert_matches_sql(m.feed_freshness(spark, table_dir), table_dir, m.FEED_FRESHNESS_SQL)
    assert_matches_sql(m.serving_month_partitions(spark, table_dir), table_dir, m.SERVING_MONTH_PARTITIONS_SQL)
    assert_matches_sql(m.missing_hours_report(spark, table_dir), table_dir, m.MISSING_HOURS_REPORT_SQL)
    assert_matches_sql(m.ingest_lag_by_run(spark, table_dir), table_dir, m.INGEST_LAG_BY_RUN_SQL)
    assert_matches_sql(m.sink_consistency_check(spark, table_dir), table_dir, m.SINK_CONSISTENCY_CHECK_SQL)


def test_city_name_variants(spark, table_dir):
    cities = pq.read_table(f"{table_dir}/hourly_weather_metrics.parquet", columns=["city"]).column(0).to_pylist()
    counts = {}
    for c in cities:
        counts[c] = counts.get(c, 0) + 1
    norm = {}
    for c in counts:
        norm.setdefault(unicodedata.normalize("NFC", c).strip().lower(), []).append(c)
    expected = [(k, c, counts[c], len(v)) for k, v in norm.items() if len(v) >= 2 for c in v]
    assert_same_rows(rows_of_spark(m.city_name_variants(spark, table_dir)), expected)


def test_estimates_within_bounds(spark, table_dir):
    con = duck_for(table_dir)
    exact = dict(con.execute(
        "SELECT CAST(timezone('UTC', event_time) AS DATE), count(DISTINCT (city, event_time, metric)) "
        "FROM hourly_weather_metrics GROUP BY 1").fetchall())
    rows = m.approx_distinct_readings_daily(spark, table_dir).collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert abs(r["distinct_readings"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]
    counts = dict(con.execute("SELECT city, count(*) FROM hourly_weather_metrics GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r["city"]: r["estimated_rows"] for r in m.approx_heavy_hitter_cities(spark, table_dir).collect()}
    for city, n in counts.items():
        if n >= 0.05 * total:
            assert city in got
        if n < 0.8 * 0.05 * total:
            assert city not in got
    for city, est in got.items():
        assert abs(est - counts[city]) <= 0.01 * total


def test_quantile_ranks(spark, table_dir):
    con = duck_for(table_dir)
    groups = {}
    for city, day, v in con.execute(
            "SELECT city, CAST(timezone('UTC', event_time) AS DATE), CAST(value AS DOUBLE) FROM air_quality_metrics "
            "WHERE metric = 'pm2_5'").fetchall():
        if not math.isnan(v):
            groups.setdefault((city, day), []).append(v)
    rows = m.approx_pm25_quantiles(spark, table_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = sorted(groups[(r["city"], r["day"])])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_duplicates_after_one_exchange(spark):
    # Made-up rows: NaN equals NaN, 0.0 equals -0.0, and a null differs from a value in the column beside it.
    sent = [(1, "a", float("nan"), "x", None)] * 2 + [(1, "a", 0.0, None, "x"), (1, "a", -0.0, None, "x"), (1, "a", 0.0, "x", None), (1, None, 0.0, "x", "x"), (2, "a", 0.0, "x", "x")]
    rows = spark.createDataFrame(sent, "h int, city string, value double, unit string, source string").selectExpr(
        "timestamp_seconds(h) AS event_time", "city", "'m' AS metric", "value", "unit", "source")
    report = m.duplicate_report_of("t", rows)
    assert exchanges_by_key(report) == 1
    assert rows_of_spark(report) == [("t", 7, 3, 2, 5)]
