"""Lasting catalog tables of a feed, filled load by load.

A feed owns five tables: serving rows (by month), lake rows and their archive
(by city and domain), rejected messages, and the record of finished loads. All
are also partitioned by ``load_id``, so a load that is repeated replaces what
it wrote before.

A load writes its serving rows, its lake rows and its rejects, and last the
record of what it loaded. Readers go by that record (:func:`finished`), so both
halves of a load become visible together, and a load that stopped half way
stays out of sight until it is repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.operators import messages
from aerotide.session import work_database
from aerotide.sinks.tables import overwrite_partitions, table_location
from aerotide.specs import FeedSpec
from aerotide.streaming.load import LAKE_COLUMNS, LAKE_SCHEMA, QUARANTINE_SCHEMA, SERVING_SCHEMA, lake_form, serving_form

LOADS_SCHEMA = "run_id string, loaded_count bigint, load_id string"

# Folder levels of the lake. A feed has few loads and domains but many cities, so with the city last a load
# makes one folder for each city; in any other order it makes up to three, and the driver makes two of them.
LAKE_FOLDERS = "load_id, domain, city"


@dataclass(frozen=True)
class FeedTables:
    """The feed's name, the catalog names of its tables, and where its stream keeps its progress."""

    feed: str
    serving: str
    lake: str
    archive: str
    rejected: str
    loads: str
    progress: str


def feed_tables(spark: SparkSession, spec: FeedSpec, database: str) -> FeedTables:
    """The feed's tables in ``database``, created where absent; the serving table has the name its spec gives."""
    work_database(spark, database)
    lake = f"{database}.{spec.lake_suffix}"
    tables = {
        f"{database}.{spec.serving_table}": (SERVING_SCHEMA, "event_month, load_id"),
        f"{lake}_lake": (LAKE_SCHEMA, LAKE_FOLDERS),
        f"{lake}_archive": (LAKE_SCHEMA, LAKE_FOLDERS),
        f"{lake}_rejected": (QUARANTINE_SCHEMA, "load_id"),
        f"{lake}_loads": (LOADS_SCHEMA, "load_id"),
    }
    for name, (schema, parts) in tables.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet PARTITIONED BY ({parts})")
    return FeedTables(spec.lake_suffix, *tables, progress=f"{table_location(spark, f'{lake}_loads')}_progress")


def write_load(batch: DataFrame, load_id: str, tables: FeedTables, between_stores: Callable[[], None] | None = None) -> None:
    """Load topic messages as ``load_id``; a load that has finished before is left as it is.

    ``between_stores`` is called after the serving rows are stored and before
    the lake rows are, for recovery drills.
    """
    spark = batch.sparkSession
    if not spark.table(tables.loads).where(F.col("load_id") == load_id).isEmpty():
        return
    # Reading messages costs far more than moving them, and a log may come in few files or row groups, each read by one task.
    spread = batch.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    classified = messages.classify(spread).withColumn("load_id", F.lit(load_id)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = classified.where("reason is null")
        serving = serving_form(good).repartitionByRange("event_month", "city", "event_time")
        overwrite_partitions(serving.sortWithinPartitions("event_month", "city", "event_time", "metric"), tables.serving)
        if between_stores is not None:
            between_stores()
        overwrite_partitions(lake_form(good).repartitionByRange("city", "domain", "event_time"), tables.lake)
        overwrite_partitions(classified.where("reason is not null"), tables.rejected)
        overwrite_partitions(good.groupBy("run_id", "load_id").agg(F.count("*").alias("loaded_count")), tables.loads)
    finally:
        classified.unpersist()


def load_stream(source: DataFrame, tables: FeedTables) -> None:
    """Load what the topic stream holds beyond the last load."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_load(batch, f"{tables.feed}-{batch_id:08d}", tables)

    (source.writeStream.foreachBatch(each_batch).option("checkpointLocation", tables.progress)
     .trigger(availableNow=True).start().awaitTermination())


def finished(spark: SparkSession, tables: FeedTables, name: str) -> DataFrame:
    """Rows of one of the feed's tables from finished loads only.

    The record of loads has a row for each load and run. Empty cities and
    domains, which partition folders keep as null, are empty again.
    """
    rows = spark.table(name).join(spark.table(tables.loads).select("load_id").distinct(), "load_id", "left_semi").drop("load_id")
    return rows.fillna("", ["city", "domain"])


def both_stores(spark: SparkSession, tables: FeedTables, archive: bool = False) -> DataFrame:
    """All visible rows with ``store``: 'serving', 'lake' and, if asked for, 'archive'.

    Serving rows have their numbers widened to double, and no run.
    """
    serving = finished(spark, tables, tables.serving).withColumns(
        {"run_id": F.lit(None).cast("string"), **{c: F.col(c).cast("double") for c in ("latitude", "longitude", "value")}})
    stores = {"serving": serving, "lake": finished(spark, tables, tables.lake)}
    if archive:
        stores["archive"] = finished(spark, tables, tables.archive)
    out = None
    for store, rows in stores.items():
        some = rows.select(F.lit(store).alias("store"), *LAKE_COLUMNS)
        out = some if out is None else out.unionByName(some)
    return out
