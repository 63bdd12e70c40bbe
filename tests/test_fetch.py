import json

from aerotide.plans.publish import fetch_payloads_with, request_table
from aerotide.sources.http import query_parameters


def test_fetch_lands_every_request(spark, small_dir, tmp_path):
    calls = []

    def fake(request):
        # Made-up API answer: a tiny hourly body echoing the coordinates.
        calls.append(request["location_id"])
        if request["pipeline"] == "current_weather_pipeline":
            return 503, "<html>busy</html>"
        body = {"hourly": {"time": ["2026-01-01T00:00"], "temperature_2m": [float(request["latitude"])],
                           "pm2_5": [1.0]}}
        return 200, json.dumps(body)

    landed = fetch_payloads_with(spark, small_dir, "run-1", fake, concurrency=3, landed=str(tmp_path / "landed"))
    requests = request_table(spark, small_dir)
    assert landed.count() == requests.count()
    assert landed.select("payload_id").distinct().count() == landed.count()
    assert {r[0] for r in landed.groupBy("http_status").count().select("http_status").collect()} == {200, 503}
    assert landed.where("city IS NULL").count() == 0


def test_query_parameters():
    req = {"latitude": 1.5, "longitude": 2.5, "block": "hourly", "fields": "pm2_5,pm10", "timezone": "UTC",
           "past_days": 3, "forecast_days": 1}
    assert query_parameters(req) == {"latitude": 1.5, "longitude": 2.5, "hourly": "pm2_5,pm10", "timezone": "UTC",
                                     "past_days": 3, "forecast_days": 1}
