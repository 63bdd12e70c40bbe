"""Serving tables stored so that later jobs find all rows of a reading in one place.

A table is partitioned by month and, within it, bucketed and sorted by city,
event time and metric. Grouping by reading, as every query over latest versions
does, then needs no exchange, and time filters skip whole months.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.functions.time import month_key
from aerotide.operators.versions import READING_KEY
from aerotide.session import work_database
from aerotide.sources.tables import SERVING_TABLES, read_table

COLUMNS = ("event_time", "city", "latitude", "longitude", "domain", "metric", "value", "unit", "source", "ingested_at")
# A month's rows should fill its buckets with files of some hundred megabytes.
BUCKETS = 8


def append_in_key_order(readings: DataFrame, table: str, buckets: int = BUCKETS) -> None:
    """Append serving rows to the catalog table ``table``, creating it if absent.

    Stored files stay as they are. ``buckets`` is fixed by the first append;
    another number is refused. Rows travel to their bucket's task, and where a
    bucket is far larger than others, several tasks write files of it.
    """
    keyed = readings.select(*COLUMNS, month_key(F.col("event_time")).alias("event_month"))
    (keyed.hint("rebalance", buckets, *READING_KEY).write.mode("append").format("parquet").partitionBy("event_month")
     .bucketBy(buckets, *READING_KEY).sortBy(*READING_KEY).saveAsTable(table))


def store_readings_in_key_order(spark: SparkSession, base: str, names: dict[str, str] | None = None) -> DataFrame:
    """Store the three serving tables in key order and return all their rows.

    ``names`` gives the catalog table for each serving table, for tables that
    last; without it, new ones are made.
    """
    database, run = work_database(spark), uuid.uuid4().hex[:12]
    found = []
    for name in SERVING_TABLES:
        table = names[name] if names else f"{database}.{name}_{run}"
        append_in_key_order(read_table(spark, base, name), table)
        found.append(spark.table(table).select(F.lit(name).alias("table_name"), *COLUMNS, "event_month"))
    return reduce(DataFrame.unionByName, found)


STORED_READINGS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, {', '.join(COLUMNS)}, "
    f"CAST(year(timezone('UTC', event_time)) * 100 + month(timezone('UTC', event_time)) AS INTEGER) AS event_month FROM {name}"
    for name in SERVING_TABLES)
