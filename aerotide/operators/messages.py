"""Topic messages: decode wire records, reject bad messages, encode records.

A message value is one UTF-8 JSON object holding the eleven-field wire
record. Decoding never fails a job: every message either decodes or gets
exactly one rejection reason, checked in this order:

``null_value``    the value is null
``not_json``      not valid UTF-8, or not one JSON object
``missing_field`` a required field is absent or null (``unit`` may be)
``bad_time``      ``event_time`` or ``ingested_at`` is not an ISO-8601 instant
``bad_value``     ``latitude``, ``longitude`` or ``value`` is not a JSON number
                  (or the bare token NaN)

Classification is a projection: no shuffle, one pass per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotide.functions.time import parse_iso_instant
from aerotide.operators import json_values as jv

# The wire record's fields, in the order producers write them.
WIRE_FIELDS = (
    "event_time", "city", "latitude", "longitude", "domain", "metric",
    "value", "unit", "source", "ingested_at", "run_id",
)
REQUIRED_FIELDS = tuple(f for f in WIRE_FIELDS if f != "unit")
NUMBER_FIELDS = ("latitude", "longitude", "value")
TIME_FIELDS = ("event_time", "ingested_at")
TEXT_FIELDS = ("city", "domain", "metric", "unit", "source", "run_id")

# The three feed topics.
FEED_TOPICS = ("current_weather_raw", "hourly_weather_raw", "air_quality_raw")

LOG_POSITION = ("topic", "partition", "offset")

DECODED_COLUMNS = LOG_POSITION + WIRE_FIELDS

_RECORD_TYPE = "struct<" + ", ".join(f"{f} variant" for f in WIRE_FIELDS) + ">"


def _field(name: str) -> Column:
    return F.col("_rec").getField(name)


def classify(messages: DataFrame) -> DataFrame:
    """Messages with ``reason`` (NULL when decodable), the decoded record columns,
    and the message value as sent in ``raw_value``."""
    text = F.col("value").cast("string")
    parsed = messages.withColumn(
        "_json", F.when(F.is_valid_utf8(text), jv.parse_json_text(text))
    ).withColumn("_rec", F.try_variant_get(F.col("_json"), "$", _RECORD_TYPE))
    # What both the reason and the record need is computed in steps of its own, else every use would compute it again.
    parsed = parsed.withColumns({
        **{f"_{f}_type": jv.variant_type(_field(f)) for f in TIME_FIELDS},
        **{f"_{f}_text": jv.as_string(_field(f)) for f in TIME_FIELDS},
        **{f"_{f}_number": jv.is_number(_field(f)) for f in NUMBER_FIELDS},
        **{f"_{f}_nan": jv.is_nan_token(_field(f)) for f in NUMBER_FIELDS},
    }).withColumns({f"_{f}_time": parse_iso_instant(F.col(f"_{f}_text")) for f in TIME_FIELDS})

    missing = F.lit(False)
    for f in REQUIRED_FIELDS:
        missing = missing | _field(f).isNull() | jv.is_json_null(_field(f))
    bad_time = F.lit(False)
    for f in TIME_FIELDS:
        bad_time = bad_time | ~((F.col(f"_{f}_type") == "STRING") & F.col(f"_{f}_time").isNotNull())
    bad_value = F.lit(False)
    for f in NUMBER_FIELDS:
        bad_value = bad_value | ~(F.col(f"_{f}_number") | F.col(f"_{f}_nan"))

    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.col("_rec").isNull(), "not_json")
        .when(missing, "missing_field")
        .when(bad_time, "bad_time")
        .when(bad_value, "bad_value")
    )
    decoded = [
        *(F.col(f"_{f}_time").alias(f) for f in TIME_FIELDS),
        *(F.when(F.col(f"_{f}_nan"), F.lit(float("nan"))).otherwise(F.try_variant_get(_field(f), "$", "double")).alias(f) for f in NUMBER_FIELDS),
        *(jv.as_string(_field(f)).alias(f) for f in TEXT_FIELDS),
    ]
    keep = [c for c in messages.columns if c not in WIRE_FIELDS]
    return jv.evaluate_once(parsed, [*keep, F.col("value").alias("raw_value")], [reason.alias("reason"), *decoded])


def feed_messages(messages: DataFrame, topics=FEED_TOPICS) -> DataFrame:
    return messages.where(F.col("topic").isin(*topics))


def decode(messages: DataFrame, topics=FEED_TOPICS) -> DataFrame:
    """One typed wire record per decodable message, with its log position."""
    c = classify(feed_messages(messages, topics))
    return c.where(F.col("reason").isNull()).select(
        F.col("topic"), F.col("partition").cast("int"), F.col("offset").cast("bigint"),
        "event_time", "city", "latitude", "longitude", "domain", "metric", "value", "unit",
        "source", "ingested_at", "run_id",
    )


def quarantine(messages: DataFrame, topics=FEED_TOPICS, keep_raw: bool = False) -> DataFrame:
    """One row per rejected message with its reason (and the raw value if asked)."""
    c = classify(feed_messages(messages, topics))
    cols = [F.col("topic"), F.col("partition").cast("int"), F.col("offset").cast("bigint"), "reason"]
    if keep_raw:
        cols.append(F.col("raw_value"))
    return c.where(F.col("reason").isNotNull()).select(*cols)


def encode(records: DataFrame) -> DataFrame:
    """Keyed messages from wire records: key = city in UTF-8, value = JSON object.

    Fields keep the wire order; a null unit is written as JSON null, and a NaN
    number as the bare token NaN (Spark's JSON writer quotes it, so the three
    numeric fields are unquoted afterwards).
    """
    body = F.to_json(F.struct(*[F.col(f) for f in WIRE_FIELDS]), {"ignoreNullFields": "false"})
    body = F.regexp_replace(body, r'"(latitude|longitude|value)":"(NaN|Infinity|-Infinity)"', '"$1":$2')
    return records.select(
        F.encode(F.col("city"), "UTF-8").alias("key"),
        F.encode(body, "UTF-8").alias("value"),
        *[c for c in records.columns if c not in WIRE_FIELDS],
    )
