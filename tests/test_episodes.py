"""Pollution episodes against SQL, and at the edges of an episode."""

from datetime import datetime

from aerotide.plans import episodes
from tests.conftest import assert_matches_sql


def test_episodes(spark, table_dir):
    assert_matches_sql(episodes.pollution_episodes(spark, table_dir), table_dir, episodes.POLLUTION_EPISODES_SQL)


def readings(spark, rows):
    """Made-up readings (city, time, metric, value), all ingested at once."""
    made = spark.createDataFrame(rows, "city string, event_time string, metric string, value double")
    return made.selectExpr("city", "cast(event_time as timestamp) event_time", "metric", "cast(value as float) value", "timestamp'2025-04-01' ingested_at")


def test_edges(spark):
    pm = [("2025-03-01 22:00", 36), ("2025-03-01 23:00", 40), ("2025-03-02 00:00", 50), ("2025-03-02 01:00", 35),  # on the threshold: ends it
          ("2025-03-02 02:00", 60), ("2025-03-02 03:01", 70), ("2025-03-02 04:00", float("nan")), ("2025-03-02 04:01", 80)]
    air = readings(spark, [("a", t, "pm2_5", float(v)) for t, v in pm])
    rain = [("2025-02-28 21:59", 100), ("2025-02-28 22:00", 1), ("2025-03-01 21:00", 2), ("2025-03-01 22:00", 100)]
    wind = [("2025-03-01 21:00", 99), ("2025-03-01 22:00", 10), ("2025-03-02 00:00", 20), ("2025-03-02 01:00", 99)]
    weather = readings(spark, [("a", t, m, float(v)) for m, some in (("precipitation_mm", rain), ("wind_speed_kmh", wind)) for t, v in some])
    got = sorted(tuple(r) for r in episodes.pollution_episodes_of(air, weather).collect())
    assert got == [
        ("a", datetime(2025, 3, 1, 22), datetime(2025, 3, 2, 0), 3, 50.0, 15.0, 3.0),
        ("a", datetime(2025, 3, 2, 2), datetime(2025, 3, 2, 2), 1, 60.0, None, 102.0),
        ("a", datetime(2025, 3, 2, 3, 1), datetime(2025, 3, 2, 4, 1), 2, 80.0, None, 102.0)]
    bare = episodes.pollution_episodes_of(air, weather.limit(0)).collect()
    assert len(bare) == 3 and all(r.avg_wind_speed_kmh is None and r.rain_before_mm is None for r in bare)
    assert episodes.pollution_episodes_of(air.limit(0), weather).collect() == []
