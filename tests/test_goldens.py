"""Golden tests: made-up payloads and serving rows with expected results worked out by hand."""

import datetime as dt
import json

from aerotide.operators import flatten
from aerotide.plans import dashboards as d
from aerotide.specs import feed_specs

# Made-up location and ingest time shared by the payloads below.
PLACE = ("Tehran", 35.6892, 51.389)
INGESTED = "2026-02-01T06:00:01.987654+00:00"

CUR = {"current_units": {"temperature_2m": "°C", "relative_humidity_2m": "%"},
       "current": {"time": "2026-02-01T06:00", "interval": 900, "temperature_2m": -3.5,
                   "relative_humidity_2m": 41, "wind_speed_10m": None, "precipitation": 0.0}}
HOURLY = {"hourly_units": {"temperature_2m": "°C", "relative_humidity_2m": "%", "precipitation": "mm"},
          "hourly": {"time": ["2026-01-31T22:00", "2026-01-31T23:00", "2026-02-01T00:00"],
                     "temperature_2m": [-1.5, None, 2.5], "relative_humidity_2m": [40, "42"],
                     "precipitation": [0.0, 0.25, 0.5, 9.0], "surface_pressure": [880.5],
                     "cloud_cover": [1, 2, 3]}}
AIR = {"hourly_units": {"pm2_5": "μg/m³", "ozone": "μg/m³", "pm10": None},
       "hourly": {"time": ["2026-01-31T22:00", "2026-01-31T23:00", "2026-02-01T00:00"],
                  "pm2_5": [10.0, 20.0, 30.0], "ozone": [50.0, None, None], "pm10": [None, None, 44.0]}}

EXPECTED = {
    "current_weather_pipeline": [
        ("2026-02-01T06:00", "temperature_c", -3.5, "°C"), ("2026-02-01T06:00", "humidity_pct", 41.0, "%"),
        ("2026-02-01T06:00", "precipitation_mm", 0.0, ""),
    ],
    "hourly_weather_pipeline": [
        ("2026-01-31T22:00", "temperature_c", -1.5, "°C"), ("2026-01-31T22:00", "humidity_pct", 40.0, "%"),
        ("2026-01-31T22:00", "precipitation_mm", 0.0, "mm"), ("2026-01-31T22:00", "surface_pressure_hpa", 880.5, ""),
        ("2026-01-31T23:00", "humidity_pct", 42.0, "%"), ("2026-01-31T23:00", "precipitation_mm", 0.25, "mm"),
        ("2026-02-01T00:00", "temperature_c", 2.5, "°C"), ("2026-02-01T00:00", "precipitation_mm", 0.5, "mm"),
    ],
    "air_quality_pipeline": [
        ("2026-01-31T22:00", "pm2_5", 10.0, "μg/m³"), ("2026-01-31T22:00", "ozone", 50.0, "μg/m³"),
        ("2026-01-31T23:00", "pm2_5", 20.0, "μg/m³"), ("2026-02-01T00:00", "pm2_5", 30.0, "μg/m³"),
        ("2026-02-01T00:00", "pm10", 44.0, None),
    ],
}


def _payloads(spark):
    rows = [(i, p, "r1", 1, *PLACE, INGESTED, 200, json.dumps(b, ensure_ascii=False))
            for i, (p, b) in enumerate([("current_weather_pipeline", CUR), ("hourly_weather_pipeline", HOURLY),
                                        ("air_quality_pipeline", AIR)])]
    return spark.createDataFrame(rows, "payload_id bigint, pipeline string, run_id string, location_id bigint, "
                                       "city string, latitude double, longitude double, ingested_at string, "
                                       "http_status int, body string")


def test_flatten_goldens(spark, small_dir):
    specs = feed_specs(spark.read.parquet(f"{small_dir}/feed_metrics.parquet"))
    payloads = _payloads(spark)
    for pipeline, expected in EXPECTED.items():
        got = flatten.records(payloads, specs.require(pipeline), with_index=False).collect()
        assert sorted((r["event_time"], r["metric"], r["value"], r["unit"]) for r in got) == sorted(expected)
        assert {(r["city"], r["latitude"], r["longitude"], r["ingested_at"], r["run_id"]) for r in got} == {
            (*PLACE, INGESTED, "r1")}


def _serving(spark, rows):
    return spark.createDataFrame(
        [(dt.datetime.fromisoformat(t), c, 35.69, 51.39, "weather", m, v, "", "s", dt.datetime(2026, 2, 1, 6))
         for c, t, m, v in rows],
        "event_time timestamp, city string, latitude float, longitude float, domain string, metric string, "
        "value float, unit string, source string, ingested_at timestamp")


def test_dashboard_goldens(spark):
    current = _serving(spark, [
        ("Tehran", "2026-01-31 11:59:59", "temperature_c", 20.0),
        ("Tehran", "2026-01-31 12:00:00", "temperature_c", 5.0),
        ("Tehran", "2026-02-01 06:00:00", "temperature_c", -3.5),
        ("Tehran", "2026-02-01 06:00:00", "humidity_pct", 41.0),
        ("Qom", "2026-02-02 06:00:00", "precipitation_mm", 1.0),
        ("Rasht", "2026-01-30 06:00:00", "temperature_c", 9.0),
    ])
    kpis = [tuple(r) for r in d.current_kpis_of(current, "2026-02-01 12:00:00").collect()]
    assert kpis == [("Qom", None, None, None), ("Tehran", 5.0, 41.0, None)]

    once = [("Tehran", t.replace("T", " "), m, v) for t, m, v, _ in EXPECTED["hourly_weather_pipeline"]]
    hourly = _serving(spark, once + once)  # the same load landed twice
    assert [tuple(r) for r in d.daily_avg_temperature_of(hourly).collect()] == [
        (dt.date(2026, 2, 1), "Tehran", 2.5), (dt.date(2026, 1, 31), "Tehran", -1.5)]
    assert [tuple(r) for r in d.daily_precipitation_of(hourly).collect()] == [
        (dt.date(2026, 2, 1), "Tehran", 1.0), (dt.date(2026, 1, 31), "Tehran", 0.5)]

    air = _serving(spark, [("Tehran", t.replace("T", " "), m, v) for t, m, v, _ in EXPECTED["air_quality_pipeline"]])
    assert [tuple(r) for r in d.pm25_trend_of(air).collect()] == [
        (dt.datetime(2026, 2, 1, 0), "Tehran", 30.0), (dt.datetime(2026, 1, 31, 23), "Tehran", 20.0),
        (dt.datetime(2026, 1, 31, 22), "Tehran", 10.0)]
    assert [tuple(r) for r in d.air_quality_heatmap_of(air).collect()] == [
        (dt.date(2026, 2, 1), "Tehran", 30.0, None), (dt.date(2026, 1, 31), "Tehran", 15.0, 50.0)]


def test_filled_empty_aggregates(spark):
    import math

    current = _serving(spark, [("Qom", "2026-02-02 06:00:00", "precipitation_mm", 1.0)])
    assert [tuple(r) for r in d.current_kpis_of(current, "2026-02-01 12:00:00", fill_empty=True).collect()] == [
        ("Qom", 0.0, 0.0, 0.0)]
    air = _serving(spark, [("Tehran", "2026-02-01 00:00:00", "pm2_5", 30.0)])
    row = d.air_quality_heatmap_of(air, fill_empty=True).collect()[0]
    assert row["avg_pm2_5"] == 30.0 and math.isnan(row["avg_ozone"])
