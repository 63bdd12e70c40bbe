"""Repair of gaps in the hourly serving tables from re-fetched responses.

The merge only inserts: a reading that the serving table holds stays as it is,
whatever the new response says. Only the months that the responses touch are
read, and only missing readings are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.functions import parse_iso_instant
from aerotide.operators import flatten
from aerotide.operators.versions import READING_KEY
from aerotide.session import materialize
from aerotide.sinks import tables
from aerotide.specs import FeedSpec
from aerotide.streaming.load import SERVING_COLUMNS, serving_form


def response_readings(payloads: DataFrame, spec: FeedSpec) -> DataFrame:
    """The readings in a feed's accepted responses, one row each, as the serving table stores them.

    Of several records of a reading the latest ingested counts, then the larger
    value (NaN largest), then that of the smaller ``payload_id``. Records whose
    times can't be read are left out.
    """
    records = flatten.records(payloads, spec, with_index=False)
    timed = records.withColumns({c: parse_iso_instant(F.col(c)) for c in ("event_time", "ingested_at")}).dropna(subset=["event_time", "ingested_at"])
    # A struct's fields are compared in order, so its largest is the record that counts.
    rank = {"ingested_at": F.date_trunc("second", "ingested_at"), "value": F.col("value").cast("float"), "turn": -F.col("payload_id")}
    rest = ("latitude", "longitude", "domain", "unit", "source")
    best = timed.withColumn("event_time", F.date_trunc("second", "event_time")).groupBy(*READING_KEY).agg(
        F.max(F.struct(*[c.alias(name) for name, c in rank.items()], *rest)).alias("best"))
    return serving_form(best.select(*READING_KEY, "best.*")).select(*SERVING_COLUMNS)


def lacking(found: DataFrame, held: DataFrame) -> DataFrame:
    """The ``found`` readings that ``held`` has no row of.

    Stored readings take far more memory than their compressed files, so they
    are merged from shuffled partitions and never broadcast whole.
    """
    return found.join(held.select(*READING_KEY).distinct().hint("merge"), list(READING_KEY), "left_anti")


def add_missing_readings(spark: SparkSession, payloads: DataFrame, spec: FeedSpec, serving_table: str, quarantine: str) -> DataFrame:
    """Append the readings that ``serving_table`` lacks and return them; repeated, it adds nothing.

    ``serving_table`` is a catalog table partitioned by ``event_month``.
    Rejected responses go to the ``quarantine`` folder, each with a reason.
    """
    tables.append(flatten.rejects(payloads, spec), quarantine)
    found = materialize(response_readings(payloads, spec))
    months = [m for (m,) in found.select("event_month").distinct().collect()]  # one for each month touched
    held = spark.table(serving_table).where(F.col("event_month").isin(months))
    missing = materialize(lacking(found, held).select(*SERVING_COLUMNS))
    (missing.repartitionByRange("event_month", "city", "event_time").sortWithinPartitions("event_month", "city", "event_time", "metric")
     .select(*spark.table(serving_table).columns).write.insertInto(serving_table))
    return missing
