"""Topic decoding and quarantine against a plain-Python reading of each message."""

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

from aerotide.functions.time import ISO_INSTANT_PATTERN
from aerotide.operators import messages as msg
from aerotide.plans import topics
from tests.conftest import assert_same_rows, rows_of_spark

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$")
REQUIRED = ["event_time", "city", "latitude", "longitude", "domain", "metric", "value", "source",
            "ingested_at", "run_id"]


def _instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    t = text.replace("Z", "+00:00")
    m = re.match(r"^(.*T\d\d:\d\d)((?:[+-].*)?)$", t)
    if m:
        t = m.group(1) + ":00" + m.group(2)
    frac = re.search(r"\.(\d+)", t)
    if frac and len(frac.group(1)) > 6:
        t = t.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool) and (not isinstance(x, float) or not math.isinf(x))


def brute(path):
    t = pq.read_table(path).to_pylist()
    good, bad = [], []
    for m in t:
        if m["topic"] not in msg.FEED_TOPICS:
            continue
        pos = (m["topic"], m["partition"], m["offset"])
        v = m["value"]
        if v is None:
            bad.append(pos + ("null_value",))
            continue
        try:
            rec = json.loads(v.decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            rec = None
        if not isinstance(rec, dict):
            bad.append(pos + ("not_json",))
            continue
        if any(rec.get(f) is None for f in REQUIRED):
            bad.append(pos + ("missing_field",))
            continue
        et, ia = _instant(rec["event_time"]), _instant(rec["ingested_at"])
        if et is None or ia is None:
            bad.append(pos + ("bad_time",))
            continue
        if not all(_is_number(rec[f]) for f in ("latitude", "longitude", "value")):
            bad.append(pos + ("bad_value",))
            continue
        good.append(pos + (et, rec["city"], float(rec["latitude"]), float(rec["longitude"]), rec["domain"],
                           rec["metric"], float(rec["value"]), rec.get("unit"), rec["source"], ia, rec["run_id"]))
    return good, bad


def test_decode_and_quarantine_match_python(spark, table_dir):
    good, bad = brute(f"{table_dir}/topic_messages.parquet")
    assert_same_rows(rows_of_spark(topics.decode_topic_messages(spark, table_dir)), good)
    assert_same_rows(rows_of_spark(topics.message_quarantine(spark, table_dir)), bad)


def test_made_up_messages_get_one_reason_each(spark):
    # Made-up messages covering every rejection reason and the NaN token.
    ok = {"event_time": "2026-01-01T06:00Z", "city": "A", "latitude": 1, "longitude": 2.5,
          "domain": "weather", "metric": "temperature_c", "value": 1.5, "unit": None,
          "source": "s", "ingested_at": "2026-01-01T07:00:00.123456+03:30", "run_id": "r"}

    def enc(d):
        return json.dumps(d).encode()

    cases = [
        (enc(ok), None),
        (json.dumps(dict(ok, value=float("nan"))).encode(), None),
        (None, "null_value"),
        (b"\xff\xfe", "not_json"),
        (b"[1, 2]", "not_json"),
        (enc(ok)[:-5], "not_json"),
        (enc({k: v for k, v in ok.items() if k != "run_id"}), "missing_field"),
        (enc(dict(ok, city=None)), "missing_field"),
        (enc({k: v for k, v in ok.items() if k != "unit"}), None),
        (enc(dict(ok, event_time="2026-01-01")), "bad_time"),
        (enc(dict(ok, ingested_at="yesterday")), "bad_time"),
        (enc(dict(ok, value="1.5")), "bad_value"),
        (enc(dict(ok, latitude=True)), "bad_value"),
        (enc(ok)[:-1] + b', "city": "B"}', None),
    ]
    df = spark.createDataFrame(
        [("hourly_weather_raw", 0, i, None, v) for i, (v, _) in enumerate(cases)],
        "topic string, partition int, offset bigint, key binary, value binary",
    )
    reasons = {r["offset"]: r["reason"] for r in msg.classify(df).collect()}
    assert reasons == {i: want for i, (_, want) in enumerate(cases)}
    decoded = {r["offset"]: r for r in msg.decode(df).collect()}
    assert math.isnan(decoded[1]["value"])
    assert decoded[0]["event_time"] == dt.datetime(2026, 1, 1, 6, 0)
    assert decoded[0]["ingested_at"] == dt.datetime(2026, 1, 1, 3, 30, 0, 123456)
    assert decoded[0]["unit"] is None
    assert decoded[len(cases) - 1]["city"] == "B"


def test_encode_round_trip(spark, table_dir):
    decoded = topics.decode_topic_messages(spark, table_dir)
    wire = decoded.selectExpr(
        "topic", "partition", "offset",
        "date_format(event_time, \"yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX\") AS event_time", "city",
        "latitude", "longitude", "domain", "metric", "value", "unit", "source",
        "date_format(ingested_at, \"yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX\") AS ingested_at", "run_id")
    again = msg.decode(msg.encode(wire))
    assert_same_rows(rows_of_spark(again), rows_of_spark(decoded))


def test_run_reconciliation_statuses(spark, table_dir):
    rows = rows_of_spark(topics.run_reconciliation(spark, table_dir))
    good, _ = brute(f"{table_dir}/topic_messages.parquet")
    pipe = {"current_weather_raw": "current_weather_pipeline", "hourly_weather_raw": "hourly_weather_pipeline",
            "air_quality_raw": "air_quality_pipeline"}
    counts = {}
    for g in good:
        k = (pipe[g[0]], g[13], g[1])
        counts[k] = counts.get(k, 0) + 1
    man = {(r["pipeline"], r["run_id"], r["shard"]): r["expected_count"]
           for r in pq.read_table(f"{table_dir}/run_manifest.parquet").to_pylist()}
    expected = []
    for k in set(counts) | set(man):
        e, n = man.get(k), counts.get(k, 0)
        status = ("unreported" if e is None else "empty" if e == 0 and n == 0 else
                  "complete" if e == n else "short" if n < e else "over")
        expected.append(k + (e, n, status))
    assert_same_rows(rows, expected)


def test_times_are_parsed_once(spark, small_dir):
    """A message's time serves its check and its record; the pattern stands once for each of the two times."""
    plan = msg.classify(spark.read.parquet(f"{small_dir}/topic_messages.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(ISO_INSTANT_PATTERN) == 2
