import unicodedata

import pyarrow.parquet as pq

from aerotide.plans import locations as loc
from tests.conftest import assert_same_rows, rows_of_spark


def _norm(s):
    return unicodedata.normalize("NFC", s).strip().lower()


def _valid(r):
    return (r["latitude"] is not None and r["longitude"] is not None and -90 <= r["latitude"] <= 90
            and -180 <= r["longitude"] <= 180)


def test_registry_check(spark, table_dir):
    rows = pq.read_table(f"{table_dir}/locations.parquet").to_pylist()
    expected = []
    for r in rows:
        dups = [o["location_id"] for o in rows if o["location_id"] < r["location_id"]
                and _norm(o["city"]) == _norm(r["city"]) and o["latitude"] == r["latitude"]
                and o["longitude"] == r["longitude"]]
        expected.append((r["location_id"], _norm(r["city"]), _valid(r), min(dups) if dups else None))
    assert_same_rows(rows_of_spark(loc.location_registry_check(spark, table_dir)), expected)


def _groups(rows, deg=0.05):
    rows = [r for r in rows if _valid(r)]
    parent = {r["location_id"]: r["location_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in rows:
        for b in rows:
            if (a["location_id"] < b["location_id"] and _norm(a["city"]) == _norm(b["city"])
                    and abs(a["latitude"] - b["latitude"]) <= deg and abs(a["longitude"] - b["longitude"]) <= deg):
                ra, rb = find(a["location_id"]), find(b["location_id"])
                parent[max(ra, rb)] = min(ra, rb)
    comp = {i: find(i) for i in parent}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return [(i, c, size[c]) for i, c in comp.items()]


def test_duplicate_groups_match_union_find(spark, table_dir):
    rows = pq.read_table(f"{table_dir}/locations.parquet").to_pylist()
    assert_same_rows(rows_of_spark(loc.location_duplicate_groups(spark, table_dir)), _groups(rows))


def test_duplicate_groups_chain(spark):
    # Made-up registry: a chain of near points under case/blank/composition variants links transitively.
    rows = [(1, "Orvessa", 36.00, 52.00), (2, " orvessa", 36.04, 52.04), (3, "ORVESSA ", 36.08, 52.08),
            (4, "Orvessa", 36.20, 52.20), (5, "Kałmora", 10.0, 10.0),
            (6, unicodedata.normalize("NFD", "Kałmora"), 10.04, 9.96), (7, "Bad", 95.0, 10.0)]
    df = spark.createDataFrame(rows, "location_id bigint, city string, latitude double, longitude double")
    got = sorted(rows_of_spark(loc.location_duplicate_groups_of(df)))
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 2), (6, 5, 2)]


def test_feed_coverage_matches_python(spark, table_dir):
    import datetime as dt

    import numpy as np

    locs = [r for r in pq.read_table(f"{table_dir}/locations.parquet").to_pylist() if r["active"]]
    feeds = {r["pipeline"]: r["serving_table"] for r in pq.read_table(f"{table_dir}/feed_metrics.parquet").to_pylist()}
    stats = {}
    for table in set(feeds.values()):
        t = pq.read_table(f"{table_dir}/{table}.parquet",
                          columns=["city", "latitude", "longitude", "event_time", "ingested_at"]).to_pylist()
        for r in t:
            k = (table, _norm(r["city"]), r["latitude"], r["longitude"])
            n, le, li = stats.get(k, (0, None, None))
            et, it = r["event_time"].replace(tzinfo=None), r["ingested_at"].replace(tzinfo=None)
            stats[k] = (n + 1, max(le, et) if le else et, max(li, it) if li else it)
    bound = dt.datetime(2026, 1, 28)
    expected = []
    for place in locs:
        for pipeline, table in feeds.items():
            k = (table, _norm(place["city"]), float(np.float32(place["latitude"])),
                 float(np.float32(place["longitude"])))
            n, le, li = stats.get(k, (0, None, None))
            expected.append((place["location_id"], pipeline, table, n, le, li, li is not None and li >= bound))
    assert_same_rows(rows_of_spark(loc.feed_coverage_by_location(spark, table_dir)), expected)
