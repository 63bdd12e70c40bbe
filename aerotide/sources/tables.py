"""Read the feed tables by name from a folder of Parquet tables.

Each table is ``<base>/<name>.parquet`` (a file or a folder of files). Column
pruning and filter pushdown reach the Parquet scan because callers select and
filter before any action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerotide.session import configure

SERVING_TABLES = ("current_weather_metrics", "hourly_weather_metrics", "air_quality_metrics")
LONG_FORMAT_TABLES = SERVING_TABLES + ("hourly_weather_lake",)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The named table under ``base``.

    Reading through here also pins the session settings the queries assume
    (UTC days and months), since callers may hand in any session.
    """
    configure(spark)
    return spark.read.parquet(table_path(base, name))


FEED_TABLES = (
    "locations", "feed_metrics", "payloads", "topic_messages", "run_manifest",
    "current_weather_metrics", "hourly_weather_metrics", "air_quality_metrics", "hourly_weather_lake",
)


def register_views(spark: SparkSession, base: str, names: tuple[str, ...] = FEED_TABLES) -> list[str]:
    """Register each table under ``base`` as a temporary view of its own name.

    Dashboard SQL can then run unchanged through ``spark.sql``, for example
    ``SELECT city, avg(value) FROM hourly_weather_metrics GROUP BY city``.
    """
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
    return list(names)
