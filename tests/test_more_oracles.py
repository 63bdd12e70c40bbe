from aerotide.plans import locations, monitoring, readings
from tests.conftest import assert_matches_sql


def test_names_and_registry(spark, table_dir):
    assert_matches_sql(monitoring.city_name_variants(spark, table_dir), table_dir, monitoring.CITY_NAME_VARIANTS_SQL)
    assert_matches_sql(locations.location_registry_check(spark, table_dir), table_dir,
                       locations.LOCATION_REGISTRY_CHECK_SQL)


def test_series_and_fits(spark, table_dir):
    assert_matches_sql(readings.hourly_gap_fill(spark, table_dir), table_dir, readings.HOURLY_GAP_FILL_SQL)
    assert_matches_sql(readings.forecast_bias_correction(spark, table_dir), table_dir,
                       readings.FORECAST_BIAS_CORRECTION_SQL)
