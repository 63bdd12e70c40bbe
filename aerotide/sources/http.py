"""Fetch API responses for a table of requests, in parallel, and land them raw.

Requests are spread over a fixed number of partitions; each task calls the
API for its rows one after another, so ``concurrency`` caps the number of
calls in flight against the service. Responses are landed as text with
their HTTP status and the ingest time; parsing happens later, in Spark
(:mod:`aerotide.operators.flatten`), so a plan that is recomputed never
repeats a call once the landed table is written.

The transport is a function ``(request: dict) -> (status, body)`` so that
tests and replays can stand in for the network. The default performs an
HTTP GET with the request's query parameters and a timeout.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transport = Callable[[dict], tuple[int, str]]

TIMEOUT_SECONDS = 45.0
DEFAULT_CONCURRENCY = 8

LANDED_SCHEMA = (
    "payload_id bigint, pipeline string, run_id string, location_id bigint, city string, latitude double, "
    "longitude double, ingested_at string, http_status int, body string"
)


def query_parameters(request: dict) -> dict:
    """The API's query parameters for one request row."""
    params = {
        "latitude": request["latitude"],
        "longitude": request["longitude"],
        request["block"]: request["fields"],
        "timezone": request["timezone"],
    }
    for key in ("past_days", "forecast_days"):
        if request.get(key) is not None and not pd.isna(request.get(key)):
            params[key] = int(request[key])
    return params


def http_get(request: dict, timeout: float = TIMEOUT_SECONDS) -> tuple[int, str]:
    """GET the request's URL; non-2xx answers keep their status and body, no answer is status 0."""
    url = request["api_url"] + "?" + urllib.parse.urlencode(query_parameters(request))
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError) as err:
        return 0, json.dumps({"error": True, "reason": str(err)})


def _fetcher(transport: Transport):
    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, stamps = [], [], []
            for request in batch.to_dict("records"):
                status, body = transport(request)
                stamps.append(dt.datetime.now(dt.timezone.utc).isoformat())
                statuses.append(int(status))
                bodies.append(body)
            out = batch.copy()
            out["http_status"] = statuses
            out["body"] = bodies
            out["ingested_at"] = stamps
            yield out

    return fetch_batches


def fetch(requests: DataFrame, run_id: str, transport: Transport | None = None,
          concurrency: int = DEFAULT_CONCURRENCY) -> DataFrame:
    """Landed responses for ``requests`` (which carry ``city`` alongside the request columns).

    Each response gets a ``payload_id`` derived from the run, feed and
    location, so re-landing a run gives the same ids.
    """
    transport = transport or http_get
    schema = requests.schema.simpleString()[len("struct<"):-1] + ", http_status int, body string, ingested_at string"
    fetched = requests.repartition(concurrency).mapInPandas(_fetcher(transport), schema)
    return fetched.select(
        F.abs(F.xxhash64(F.lit(run_id), "pipeline", "location_id")).alias("payload_id"),
        "pipeline", F.lit(run_id).alias("run_id"), "location_id", "city", "latitude", "longitude",
        "ingested_at", "http_status", "body",
    )
