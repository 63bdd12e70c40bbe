"""Histories equal one plain computation, however the rows arrive; readings find their place."""

import os
import uuid
from pathlib import Path
from aerotide.plans import places
from aerotide.session import work_database
from aerotide.sources.tables import read_table
from tests.conftest import assert_matches_sql, exchanges_by_key


def table(spark, name):
    return f"{work_database(spark)}.{name}_{uuid.uuid4().hex[:8]}"


def test_places(spark, table_dir):
    quarantine = table(spark, "unknown")
    for _ in range(2):
        assert_matches_sql(places.readings_by_place(spark, table_dir, quarantine), table_dir, places.READINGS_BY_PLACE_SQL)
    readings = [read_table(spark, table_dir, n) for n in places.HOURLY_TABLES]
    both = readings[0].unionByName(readings[1])
    known = both.join(places.sites_of(both, read_table(spark, table_dir, "locations")), list(places.SITE)).count()
    assert spark.table(quarantine).count() + known == both.count()


def test_readings_are_dealt_out_once_for_their_places(spark, small_dir):
    assert exchanges_by_key(places.readings_by_place(spark, small_dir)) == 1
