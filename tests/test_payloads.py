"""Flattening and the payload quarantine against a plain-Python reading of each body."""

import json
import math
import re

import pyarrow.parquet as pq
import pytest

from aerotide.operators import flatten
from aerotide.plans import payloads as pl
from aerotide.specs import feed_specs
from tests.conftest import assert_same_rows, rows_of_spark

DECIMAL = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")

SPECS = {
    "hourly_weather_pipeline": ("hourly", [("temperature_2m", "temperature_c"), ("relative_humidity_2m", "humidity_pct"),
                                           ("wind_speed_10m", "wind_speed_kmh"), ("precipitation", "precipitation_mm"),
                                           ("surface_pressure", "surface_pressure_hpa")], "weather", "open-meteo"),
    "air_quality_pipeline": ("hourly", [(p, p) for p in ("pm2_5", "pm10", "ozone", "nitrogen_dioxide", "sulphur_dioxide")],
                             "air_quality", "open-meteo-air-quality"),
    "current_weather_pipeline": ("current", [("temperature_2m", "temperature_c"), ("relative_humidity_2m", "humidity_pct"),
                                             ("wind_speed_10m", "wind_speed_kmh"), ("precipitation", "precipitation_mm")],
                                 "weather", "open-meteo"),
}


def loose(x):
    if isinstance(x, bool) or (isinstance(x, (int, float))):
        return True
    return isinstance(x, str) and (bool(DECIMAL.match(x)) or x == "NaN")


def num(x):
    if isinstance(x, bool):
        return 1.0 if x else 0.0
    return float(x)


def brute(rows, pipeline):
    block_name, fields, domain, source = SPECS[pipeline]
    recs, rejects = [], []
    for p in rows:
        if p["pipeline"] != pipeline:
            continue
        head = (p["payload_id"], p["pipeline"], p["run_id"])
        if p["http_status"] != 200:
            rejects.append(head + ("http_status",))
            continue
        try:
            j = json.loads(p["body"])
        except ValueError:
            j = None
        if not isinstance(j, dict):
            rejects.append(head + ("not_json",))
            continue
        block = j.get(block_name)
        block = block if isinstance(block, dict) else {}
        units = j.get(f"{block_name}_units")
        units = units if isinstance(units, dict) else {}

        def unit(f):
            return "" if f not in units else units[f]

        tail = (p["city"], p["latitude"], p["longitude"])
        if block_name == "current":
            cells = [(f, m, block.get(f)) for f, m in fields]
            if any(c is not None and not loose(c) for _, _, c in cells):
                rejects.append(head + ("bad_value",))
                continue
            t = block.get("time")
            if isinstance(t, str) and t:
                for f, m, c in cells:
                    if c is not None:
                        recs.append((p["payload_id"], t) + tail + (domain, m, num(c), unit(f), source,
                                                                  p["ingested_at"], p["run_id"]))
            continue
        times = block.get("time") if isinstance(block.get("time"), list) else []
        series = {f: (block.get(f) if isinstance(block.get(f), list) else []) for f, _ in fields}
        n = len(times)
        if any(x is not None and not loose(x) for s in series.values() for x in s[:n]):
            rejects.append(head + ("bad_value",))
            continue
        if any(t is None and any(i < len(s) and s[i] is not None for s in series.values())
               for i, t in enumerate(times)):
            rejects.append(head + ("null_time",))
            continue
        for i, t in enumerate(times):
            for f, m in fields:
                s = series[f]
                if i < len(s) and s[i] is not None:
                    recs.append((p["payload_id"], i, t) + tail + (domain, m, num(s[i]), unit(f), source,
                                                                  p["ingested_at"], p["run_id"]))
    return recs, rejects


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01", "sf0.1"])
def payload_dir(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_flatten_and_quarantine_match_python(spark, payload_dir):
    rows = pq.read_table(f"{payload_dir}/payloads.parquet").to_pylist()
    all_rejects = []
    for pipeline, fn in (("hourly_weather_pipeline", pl.flatten_hourly_weather),
                         ("air_quality_pipeline", pl.flatten_air_quality),
                         ("current_weather_pipeline", pl.flatten_current_weather)):
        recs, rej = brute(rows, pipeline)
        all_rejects += rej
        assert_same_rows(rows_of_spark(fn(spark, payload_dir)), recs)
    assert_same_rows(rows_of_spark(pl.payload_quarantine(spark, payload_dir)), all_rejects)


def test_made_up_payloads(spark, small_dir):
    # Made-up response bodies covering the edge cases of the flattening rules.
    bodies = {
        1: {"hourly_units": {"temperature_2m": "°C", "relative_humidity_2m": "%", "precipitation": "mm"},
            "hourly": {"time": ["2026-01-31T22:00", "2026-01-31T23:00", "2026-02-01T00:00"],
                       "temperature_2m": [-1.5, None, 2.5], "relative_humidity_2m": [40, "42"],
                       "precipitation": [0.0, 0.25, 0.5, 9.0], "surface_pressure": [880.5],
                       "cloud_cover": [1, 2, 3]}},
        2: {},
        3: {"hourly": None},
        4: {"hourly": {"time": [], "temperature_2m": [1]}},
        5: {"hourly": {"time": ["2026-01-01T00:00"], "temperature_2m": ["n/a"]}},
        6: {"hourly": {"time": [None, "2026-01-01T01:00"], "temperature_2m": [1.0, 2.0]}},
        7: {"hourly": {"time": ["2026-01-01T00:00"], "temperature_2m": [True], "precipitation": ["NaN"],
                       "wind_speed_10m": None}, "hourly_units": {"temperature_2m": None}},
        8: {"hourly": {"time": ["2026-01-01T00:00"], "temperature_2m": [1, "n/a"]}},
    }
    rows = [(pid, "hourly_weather_pipeline", "r1", 1, "Tehran", 35.6892, 51.389,
             "2026-02-01T06:00:01.987654+00:00", 200, json.dumps(b)) for pid, b in bodies.items()]
    rows.append((9, "hourly_weather_pipeline", "r1", 1, "Tehran", 35.6892, 51.389, "x", 503, "<html>busy</html>"))
    rows.append((10, "hourly_weather_pipeline", "r1", 1, "Tehran", 35.6892, 51.389, "x", 200, '{"hourly": {"ti'))
    df = spark.createDataFrame(rows, "payload_id bigint, pipeline string, run_id string, location_id bigint, "
                                     "city string, latitude double, longitude double, ingested_at string, "
                                     "http_status int, body string")
    spec = feed_specs(spark.read.parquet(f"{small_dir}/feed_metrics.parquet")).require("hourly_weather_pipeline")
    reasons = {r["payload_id"]: r["reason"] for r in flatten.rejects(df, spec).collect()}
    assert reasons == {5: "bad_value", 6: "null_time", 9: "http_status", 10: "not_json"}
    got = {(r["payload_id"], r["time_index"], r["metric"]): (r["value"], r["unit"])
           for r in flatten.records(df, spec).collect()}
    assert got[(1, 0, "temperature_c")] == (-1.5, "°C")
    assert got[(1, 1, "humidity_pct")] == (42.0, "%")
    assert got[(1, 0, "surface_pressure_hpa")] == (880.5, "")
    assert (1, 1, "temperature_c") not in got and (1, 3, "precipitation_mm") not in got
    assert len([k for k in got if k[0] == 1]) == 8
    assert got[(7, 0, "temperature_c")] == (1.0, None)
    assert math.isnan(got[(7, 0, "precipitation_mm")][0])
    assert got[(8, 0, "temperature_c")] == (1.0, "")
    assert not any(k[0] in (2, 3, 4) for k in got)
