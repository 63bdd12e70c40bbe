from aerotide.plans import dashboards as d
from tests.conftest import assert_matches_sql


def test_current_kpis(spark, table_dir):
    assert_matches_sql(d.current_kpis(spark, table_dir), table_dir, d.CURRENT_KPIS_SQL, ordered=True)


def test_daily_avg_temperature(spark, table_dir):
    assert_matches_sql(d.daily_avg_temperature(spark, table_dir), table_dir, d.DAILY_AVG_TEMPERATURE_SQL, ordered=True)


def test_daily_precipitation(spark, table_dir):
    assert_matches_sql(d.daily_precipitation(spark, table_dir), table_dir, d.DAILY_PRECIPITATION_SQL, ordered=True)


def test_pm25_trend(spark, table_dir):
    assert_matches_sql(d.pm25_trend(spark, table_dir), table_dir, d.PM25_TREND_SQL, ordered=True)
    assert_matches_sql(d.pm25_trend_top100(spark, table_dir), table_dir, d.PM25_TREND_TOP100_SQL, ordered=True)


def test_heatmaps(spark, table_dir):
    assert_matches_sql(d.air_quality_heatmap(spark, table_dir), table_dir, d.AIR_QUALITY_HEATMAP_SQL, ordered=True)
    assert_matches_sql(d.air_quality_daily_wide(spark, table_dir), table_dir, d.AIR_QUALITY_DAILY_WIDE_SQL)


def test_daily_weather_summary(spark, table_dir):
    assert_matches_sql(d.daily_weather_summary(spark, table_dir), table_dir, d.DAILY_WEATHER_SUMMARY_SQL)


def test_table_counts(spark, table_dir):
    assert_matches_sql(d.table_counts(spark, table_dir), table_dir, d.TABLE_COUNTS_SQL)
