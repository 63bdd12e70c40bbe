"""Jobs over the lasting tables of all feeds: ingest, upkeep, and loads that stay consistent.

Each job takes every feed that the spec table describes. Its tables stand in a
catalog ``database`` (see :mod:`aerotide.streaming.feed_tables`); a later call
with the same name goes on from there, and without a name a new database is
made. A catalog that outlives the session is needed for that.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.plans.publish import MANIFEST_SCHEMA, PublishTargets, publish_feed
from aerotide.plans.upkeep import apply_retention, compact_lake
from aerotide.sources.tables import read_table, table_path
from aerotide.sources.topic import table_pattern, topic_stream
from aerotide.specs import FeedSpec, feed_specs
from aerotide.streaming.feed_tables import FeedTables, both_stores, feed_tables, finished, load_stream, write_load
from aerotide.streaming.load import SERVING_COLUMNS

UPKEEP_CUTOFF = "2026-01-29 00:00:00"
STOP_DAY = "2026-01-31"


def open_feeds(spark: SparkSession, base: str, database: str | None = None) -> dict[str, tuple[FeedSpec, FeedTables]]:
    """Spec and tables of each feed by pipeline name; tables are created where absent."""
    database = database or f"feeds_{uuid.uuid4().hex[:12]}"
    specs = feed_specs(read_table(spark, base, "feed_metrics"))
    return {name: (spec, feed_tables(spark, spec, database)) for name, spec in sorted(specs.items())}


def _together(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def publish_new_payloads(spark: SparkSession, payload_table: str, specs: list[FeedSpec], targets: PublishTargets, progress: str) -> None:
    """Publish the landed responses that arrived since the last call, feed by feed.

    A stop between a feed's messages and their entry in the manifest sends
    those messages again, as with any producer; :func:`run_checks` then
    reports the run as 'over'.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        for spec in specs:
            publish_feed(batch.sparkSession, batch, spec, targets)

    landed = spark.readStream.schema(spark.read.parquet(payload_table).schema).parquet(table_pattern(payload_table))
    (landed.writeStream.foreachBatch(each_batch).option("checkpointLocation", progress)
     .trigger(availableNow=True).start().awaitTermination())


def run_checks(spark: SparkSession, feeds: dict[str, tuple[FeedSpec, FeedTables]], manifest: str) -> DataFrame:
    """Produced and loaded messages of each run, and whether they agree: 'complete', 'short' or 'over'.

    Counts come from the manifest and from the record of loads, not from the
    messages. A run whose messages were partly rejected is 'short'.
    """
    produced = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest).groupBy("pipeline", "run_id").agg(
        F.sum("expected_count").alias("produced_count"))
    loaded = _together([spark.table(tables.loads).select(F.lit(name).alias("pipeline"), "run_id", "loaded_count")
                        for name, (_, tables) in feeds.items()]).groupBy("pipeline", "run_id").agg(F.sum("loaded_count").alias("loaded_count"))
    both = produced.join(loaded, ["pipeline", "run_id"], "full").fillna(0, ["produced_count", "loaded_count"])
    return both.withColumn("status", F.when(F.col("loaded_count") < F.col("produced_count"), "short")
                           .when(F.col("loaded_count") > F.col("produced_count"), "over").otherwise("complete"))


def ingest_all_feeds(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Publish the landed responses of every feed, load its topic, and return the rows of all serving tables.

    Both halves go on where the last call with this ``database`` stopped.
    Counts of all runs are checked after the load and kept in the table
    ``run_checks``.
    """
    database = database or f"feeds_{uuid.uuid4().hex[:12]}"
    feeds = open_feeds(spark, base, database)
    root = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/published"
    targets = PublishTargets.under(root)
    publish_new_payloads(spark, table_path(base, "payloads"), [spec for spec, _ in feeds.values()], targets, f"{root}/progress")
    for spec, tables in feeds.values():
        load_stream(topic_stream(spark, targets.topic_log, (spec.topic,)), tables)
    run_checks(spark, feeds, targets.manifest).write.mode("overwrite").saveAsTable(f"{database}.run_checks")
    return _together([finished(spark, tables, tables.serving).select(F.lit(spec.serving_table).alias("table_name"), *SERVING_COLUMNS)
                      for spec, tables in feeds.values()])


def stored_rows(spark: SparkSession, feeds: dict[str, tuple[FeedSpec, FeedTables]], archive: bool = False) -> DataFrame:
    """All visible rows of every feed with their pipeline and store."""
    return _together([both_stores(spark, tables, archive).select(F.lit(name).alias("pipeline"), "*")
                      for name, (_, tables) in feeds.items()]).select("pipeline", "store", *STORED_COLUMNS)


STORED_COLUMNS = ("event_time", "city", "latitude", "longitude", "domain", "metric", "value", "unit", "source", "ingested_at", "run_id")


def load_all_topics(spark: SparkSession, base: str, database: str | None = None) -> dict[str, tuple[FeedSpec, FeedTables]]:
    """Load what every feed's topic holds beyond the last load; returns the feeds as :func:`open_feeds` does."""
    feeds = open_feeds(spark, base, database)
    for spec, tables in feeds.values():
        load_stream(topic_stream(spark, table_pattern(table_path(base, "topic_messages")), (spec.topic,)), tables)
    return feeds


def retain_and_archive_loaded_feeds(spark: SparkSession, base: str, cutoff: str = UPKEEP_CUTOFF, database: str | None = None) -> DataFrame:
    """Load every topic into its tables, drop serving rows before ``cutoff``, move such lake rows to the archive.

    Returns every row then stored. Repeated with the same cutoff, or after a
    stop at any point, it loses and doubles nothing.
    """
    feeds = load_all_topics(spark, base, database)
    for _, tables in feeds.values():
        apply_retention(spark, tables.serving, cutoff)
        compact_lake(spark, tables.lake, tables.archive, cutoff)
    return stored_rows(spark, feeds, archive=True)


class Stopped(RuntimeError):
    """Raised by a recovery drill to stop a load at a chosen point."""


def load_by_day(spark: SparkSession, messages: DataFrame, tables: FeedTables, until: str | None = None,
                between_stores: Callable[[str], None] | None = None) -> None:
    """One load for each UTC day of the messages' timestamps, in order; days that are loaded already are skipped.

    ``until`` is the last day to load. ``between_stores`` is called with the
    day after its serving rows are stored and before its lake rows are.
    """
    day = F.to_date("timestamp")
    days = messages.where(day <= F.lit(until).cast("date")) if until else messages
    for (one,) in days.select(day.alias("day")).distinct().orderBy("day").collect():  # one row for each day
        write_load(messages.where(day == F.lit(one)), f"{tables.feed}-{one}", tables,
                   (lambda: between_stores(str(one))) if between_stores else None)


def load_both_sinks_atomically(spark: SparkSession, base: str, stop_day: str = STOP_DAY, database: str | None = None) -> DataFrame:
    """Recovery drill: daily loads, of which that of ``stop_day`` stops between its two stores.

    Returns what readers of both stores then see: all messages of earlier days
    in each, and neither half of the stopped load. :func:`load_by_day` later
    completes it.
    """
    feeds = open_feeds(spark, base, database)

    def stop(day: str) -> None:
        if day == stop_day:
            raise Stopped(day)

    for spec, tables in feeds.values():
        messages = read_table(spark, base, "topic_messages").where(F.col("topic") == spec.topic)
        try:
            load_by_day(spark, messages, tables, stop_day, stop)
        except Stopped:
            pass
    return stored_rows(spark, feeds)
