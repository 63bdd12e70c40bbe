"""Latest version of each reading.

A reading is one (city, event_time, metric), city as exact text. Daily fetches
re-send past days and whole loads can land twice, so a reading may have many
rows. Its latest version is the row with the greatest ``ingested_at``; ties
go to the larger value, with NaN counting as the largest (Spark's float
ordering already does this).

The choice is a grouped ``max`` over a struct whose leading fields are the
ordering keys, run as a partial (map-side) aggregate followed by one hash
exchange on the reading key. The map-side pass matters for skew: however
many copies of one reading arrive (a reload storm, a stuck producer), each
map task forwards at most one row per reading, so no reduce task receives a
hot reading's copies. Hash-partitioning first and aggregating once is about
twice as fast on well-spread data but would send every copy of a hot
reading to one task, so :func:`latest_versions` does not use it. Where two
groupings follow each other, :func:`by_reading` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READING_KEY = ("city", "event_time", "metric")


def latest_versions(
    df: DataFrame,
    carry: Sequence[str] = ("value",),
    key: Sequence[str] = READING_KEY,
) -> DataFrame:
    """One row per reading with the latest version's ``ingested_at`` and ``carry`` columns."""
    carry = [c for c in carry if c not in ("ingested_at", "value")]
    best = F.max(F.struct(F.col("ingested_at"), F.col("value"), *[F.col(c) for c in carry])).alias("_best")
    return df.groupBy(*key).agg(best).select(
        *key,
        F.col("_best.ingested_at").alias("ingested_at"),
        F.col("_best.value").alias("value"),
        *[F.col(f"_best.{c}").alias(c) for c in carry],
    )


def by_reading(df: DataFrame, key: Sequence[str] = READING_KEY) -> DataFrame:
    """``df`` with all rows of a reading in one partition.

    Groupings by reading and further columns, and then by reading alone, need
    no other exchange. Rows travel once, as they lie in the table, where they
    compress well; partial aggregates of both groupings take several times as
    much. In exchange, one task reads all copies of a much repeated reading.
    """
    return df.repartition(*key)


def latest_versions_with_counts(df: DataFrame, key: Sequence[str] = READING_KEY) -> DataFrame:
    """Latest versions plus ``versions`` (all rows) and ``distinct_ingests``.

    Two grouped aggregates: rows are first combined per (reading, ingest), then
    per reading. Both shuffle their results, unless ``df`` has each reading in
    one partition, through :func:`by_reading` or as the table is stored.
    """
    per_ingest = df.groupBy(*key, "ingested_at").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.struct("value", "unit", "latitude", "longitude")).alias("_top"),
    )
    per_reading = per_ingest.groupBy(*key).agg(
        F.sum("_rows").alias("versions"),
        F.count(F.lit(1)).alias("distinct_ingests"),
        F.max(F.struct("ingested_at", "_top")).alias("_best"),
    )
    return per_reading.select(
        *key,
        F.col("_best._top.latitude").alias("latitude"),
        F.col("_best._top.longitude").alias("longitude"),
        F.col("_best._top.value").alias("value"),
        F.col("_best._top.unit").alias("unit"),
        F.col("_best.ingested_at").alias("ingested_at"),
        F.col("versions").cast("bigint").alias("versions"),
        F.col("distinct_ingests").cast("bigint").alias("distinct_ingests"),
    )
