"""Withdrawal of one faulty run from the lasting tables of all feeds.

Serving rows don't name their run, but the lake holds the same messages with
it. So the lake tells which serving rows the run loaded, and how many equal
ones other runs did. Only partitions that hold rows of the run are rewritten.

The lake gives up the run's rows after the serving table, and the record of
loads comes last. A withdrawal that stopped finds what it needs when it is
repeated, and every step may be repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.plans.feeds import load_all_topics, stored_rows
from aerotide.plans.upkeep import drop_partitions, finish_open_move, partitions_of
from aerotide.session import materialize
from aerotide.sinks.tables import in_partitions, overwrite_partitions, partition_columns
from aerotide.streaming.feed_tables import FeedTables
from aerotide.streaming.load import serving_form

FAULTY_RUN = "scheduled__2026-01-30T00:00:00+00:00"


def _replace(table: str, touched: DataFrame, kept: DataFrame, order: tuple[str, ...]) -> None:
    """Let the ``touched`` partitions of ``table`` hold the rows ``kept``; those without any are dropped."""
    spark, parts = kept.sparkSession, partition_columns(kept.sparkSession, table)
    kept = materialize(kept)
    overwrite_partitions(kept.repartitionByRange(*order).sortWithinPartitions(*order), table)
    left = kept.select(*parts).distinct()
    drop_partitions(spark, table, partitions_of(in_partitions(touched, left, "left_anti"), parts))


def _clear_serving(tables: FeedTables, lake: DataFrame, of_run: Column, loads: list[str]) -> None:
    serving = lake.sparkSession.table(tables.serving).where(F.col("load_id").isin(loads))
    sent = serving_form(lake.where(of_run))
    touched = materialize(sent.select("event_month", "load_id").distinct())
    if touched.isEmpty():
        return

    def counted(rows: DataFrame, held: int, others: int, withdrawn: bool) -> DataFrame:
        return rows.select(*serving.columns, F.lit(held).alias("held"), F.lit(others).alias("others"), F.lit(withdrawn).alias("withdrawn"))

    # Equal rows can't be told apart, so as many stay as other runs loaded. Rows that retention dropped don't come back.
    counts = (counted(in_partitions(serving, touched), 1, 0, False).unionByName(counted(in_partitions(serving_form(lake.where(~of_run)), touched), 0, 1, False))
              .unionByName(counted(sent, 0, 0, True)).groupBy(*serving.columns)
              .agg(F.sum("held").alias("held"), F.sum("others").alias("others"), F.max("withdrawn").alias("withdrawn")))
    copies = F.when(F.col("withdrawn"), F.least("held", "others")).otherwise(F.col("held"))
    kept = counts.withColumn("copies", copies).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    _replace(tables.serving, touched, kept.select(*serving.columns), ("event_month", "city", "event_time", "metric"))


def _clear_lake(spark: SparkSession, table: str, of_run: Column, loads: list[str]) -> None:
    rows, parts = spark.table(table).where(F.col("load_id").isin(loads)), partition_columns(spark, table)
    touched = materialize(rows.where(of_run).select(*parts).distinct())
    if not touched.isEmpty():
        kept = in_partitions(rows.where(~of_run), touched)
        _replace(table, touched, kept, ("city", "domain", "event_time"))


def withdraw(spark: SparkSession, tables: FeedTables, run_id: str, after_step: Callable[[str], None] | None = None) -> None:
    """Take the rows of ``run_id`` out of a feed's serving table, lake and archive.

    What other runs loaded stays, equal rows included. An unknown run, or one
    that is withdrawn already, changes nothing. The record of loads keeps the
    run with a count of 0, so its messages are not loaded again. ``after_step``
    is called with the name of each finished step, for recovery drills.
    """
    done = after_step or (lambda step: None)
    of_run = F.col("run_id").eqNullSafe(F.lit(run_id))
    record = spark.table(tables.loads)
    loads = [load for (load,) in record.where(of_run & (F.col("loaded_count") > 0)).select("load_id").distinct().collect()]  # a run has few loads
    if not loads:
        return
    finish_open_move(spark, tables.lake, tables.archive)
    both = spark.table(tables.lake).unionByName(spark.table(tables.archive)).where(F.col("load_id").isin(loads))
    # Partition folders keep an empty city or domain as null; serving rows have it empty.
    _clear_serving(tables, both.fillna("", ["city", "domain"]), of_run, loads)
    done("serving")
    _clear_lake(spark, tables.lake, of_run, loads)
    done("lake")
    _clear_lake(spark, tables.archive, of_run, loads)
    done("archive")
    count = F.when(of_run, F.lit(0)).otherwise(F.col("loaded_count")).cast("long")
    overwrite_partitions(materialize(record.where(F.col("load_id").isin(loads)).withColumn("loaded_count", count)), tables.loads)


def withdraw_run(spark: SparkSession, base: str, run_id: str = FAULTY_RUN, database: str | None = None) -> DataFrame:
    """Load every topic into its tables, take ``run_id`` out of all of them, and return the rows left in both stores."""
    feeds = load_all_topics(spark, base, database)
    for _, tables in feeds.values():
        withdraw(spark, tables, run_id)
    return stored_rows(spark, feeds)
