"""Flatten landed API responses into long-format wire records.

An hourly response holds parallel arrays indexed by ``hourly.time``; a
current response holds one snapshot in ``current``. For each listed field of
the feed's spec, every non-null cell within the time axis becomes one
record ``(event_time, city, latitude, longitude, domain, metric, value, unit,
source, ingested_at, run_id)``. City, coordinates, ingest time and run come
from the payload row, not the body.

A payload is rejected, with one reason, when it cannot be published:

``http_status``  the fetch did not return 200
``not_json``     the body is not one JSON object (cut off, HTML, empty)
``bad_value``    a listed cell within the time axis is not null, a number,
                 true/false, or a string reading as a decimal or ``NaN``
``null_time``    a time element is null while a listed cell there has a value

``{}``, a null block and an empty time axis are not rejects; they simply
yield no records. Every check is an expression over the payload's own row
(higher-order functions over its arrays), so flattening is one narrow pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotide.operators import json_values as jv
from aerotide.specs import FeedSpec

PAYLOAD_COLUMNS = ("payload_id", "pipeline", "run_id", "location_id", "city", "latitude", "longitude",
                   "ingested_at", "http_status", "body")

RECORD_COLUMNS = ("event_time", "city", "latitude", "longitude", "domain", "metric", "value", "unit",
                  "source", "ingested_at", "run_id")


def _has_value(cell: Column) -> Column:
    return cell.isNotNull() & ~jv.is_json_null(cell)


def _unit(units: Column, api_field: str) -> Column:
    """Unit for a field: '' when the key is absent, NULL when explicitly null."""
    cell = F.try_element_at(units, F.lit(api_field))
    return (
        F.when(units.isNull() | ~F.map_contains_key(units, F.lit(api_field)), F.lit(""))
        .when(jv.is_json_null(cell), F.lit(None).cast("string"))
        .otherwise(jv.as_string(cell))
    )


def parse(payloads: DataFrame, spec: FeedSpec) -> DataFrame:
    """The spec's payloads with their block parsed and a rejection ``reason`` (NULL if accepted)."""
    block = spec.block
    rows = payloads.where(F.col("pipeline") == spec.pipeline)
    body_json = rows.withColumn("_json", jv.parse_json_text(F.col("body")))
    j = F.col("_json")
    cols = {"_units": F.try_variant_get(j, f"$.{block}_units", "map<string,variant>")}
    if block == "current":
        cols["_time"] = F.try_variant_get(j, "$.current.time", "string")
        for api, _ in spec.fields:
            cols[f"_c_{api}"] = F.try_variant_get(j, f"$.current.{api}", "variant")
    else:
        cols["_times"] = F.try_variant_get(j, f"$.{block}.time", "array<variant>")
        for api, _ in spec.fields:
            cols[f"_s_{api}"] = F.try_variant_get(j, f"$.{block}.{api}", "array<variant>")
    is_object = F.try_variant_get(j, "$", "map<string,variant>").isNotNull()
    extracted = jv.evaluate_once(
        body_json, [F.col(c) for c in rows.columns],
        [j.isNull().alias("_no_json"), is_object.alias("_is_object"), *[v.alias(k) for k, v in cols.items()]],
    )

    if block == "current":
        bad_value = F.lit(False)
        for api, _ in spec.fields:
            cell = F.col(f"_c_{api}")
            bad_value = bad_value | (_has_value(cell) & ~jv.is_loose_number(cell))
        null_time = F.lit(False)
    else:
        n = F.coalesce(F.size("_times"), F.lit(0))
        bad_value = F.lit(False)
        for api, _ in spec.fields:
            series = F.coalesce(F.col(f"_s_{api}"), F.array().cast("array<variant>"))
            bad = F.filter(series, lambda x, i: (i < n) & _has_value(x) & ~jv.is_loose_number(x))
            bad_value = bad_value | (F.size(bad) > 0)
        times = F.coalesce(F.col("_times"), F.array().cast("array<variant>"))

        def any_value_at(i: Column) -> Column:
            out = F.lit(False)
            for api, _ in spec.fields:
                out = out | F.coalesce(_has_value(F.get(F.col(f"_s_{api}"), i)), F.lit(False))
            return out

        null_time = F.size(F.filter(times, lambda t, i: ~_has_value(t) & any_value_at(i))) > 0

    reason = (
        F.when(F.col("http_status") != 200, "http_status")
        .when(F.col("_no_json") | ~F.col("_is_object"), "not_json")
        .when(bad_value, "bad_value")
        .when(null_time, "null_time")
    )
    return jv.evaluate_once(extracted, [F.col(c) for c in extracted.columns], [reason.alias("reason")])


def rejects(payloads: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rejected payloads of one feed: (payload_id, pipeline, run_id, reason)."""
    return parse(payloads, spec).where(F.col("reason").isNotNull()).select(
        "payload_id", "pipeline", "run_id", "reason"
    )


def records(payloads: DataFrame, spec: FeedSpec, with_index: bool = True) -> DataFrame:
    """Wire records of the feed's accepted payloads, keyed by payload and position."""
    return parsed_records(parse(payloads, spec), spec, with_index)


def parsed_records(parsed: DataFrame, spec: FeedSpec, with_index: bool = True) -> DataFrame:
    """As :func:`records`, from payloads that :func:`parse` has been through."""
    p = parsed.where(F.col("reason").isNull())
    carry = [F.col(c) for c in ("payload_id", "city", "latitude", "longitude", "ingested_at", "run_id")]
    cell_type = "struct<metric: string, cell: variant, unit: string>"
    if spec.block == "current":
        time_ok = F.col("_time").isNotNull() & (F.length("_time") > 0)
        cells = F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(f"_c_{api}").alias("cell"), _unit(F.col("_units"), api).alias("unit"))
            for api, m in spec.fields
        ]).cast(f"array<{cell_type}>")
        flat = p.where(time_ok).select(*carry, F.col("_time").alias("event_time"), F.inline(cells))
        index_cols = []
    else:
        # Zip the time axis with the series first, so each exploded row holds
        # only its own cells instead of every series in full. Series are
        # coalesced to empty arrays (a null input would null the zip) and the
        # zip, padded to the longest series, is cut back to the time axis.
        empty = F.array().cast("array<variant>")
        p = p.withColumns({
            **{f"_u_{api}": _unit(F.col("_units"), api) for api, _ in spec.fields},
            "t": F.coalesce(F.col("_times"), empty),
            **{f"c{k}": F.coalesce(F.col(f"_s_{api}"), empty) for k, (api, _) in enumerate(spec.fields)},
        })
        zipped = F.arrays_zip(F.col("t"), *[F.col(f"c{k}") for k in range(len(spec.fields))])
        exploded = p.select(
            *carry, *[F.col(f"_u_{api}") for api, _ in spec.fields], F.size("t").alias("_n"),
            F.posexplode(zipped).alias("time_index", "_cells"),
        ).where(F.col("time_index") < F.col("_n"))
        cells = F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col("_cells").getField(f"c{k}").alias("cell"),
                     F.col(f"_u_{api}").alias("unit"))
            for k, (api, m) in enumerate(spec.fields)
        ]).cast(f"array<{cell_type}>")
        flat = exploded.select(*carry, F.col("time_index").cast("int"),
                               jv.as_string(F.col("_cells").getField("t")).alias("event_time"), F.inline(cells))
        index_cols = ["time_index"] if with_index else []
    out = flat.where(_has_value(F.col("cell"))).select(
        "payload_id", *index_cols, "event_time", "city", "latitude", "longitude",
        F.lit(spec.domain).alias("domain"), "metric", jv.as_double(F.col("cell")).alias("value"), "unit",
        F.lit(spec.source).alias("source"), "ingested_at", "run_id",
    )
    return out
