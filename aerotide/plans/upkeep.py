"""Table upkeep: retention of the serving table and compaction of the lake.

Both work on catalog tables that Spark manages, through partition DDL and
dynamic partition overwrite, so files are removed by the catalog as part of
dropping or replacing a partition. Rows that are rewritten (the boundary
month, or lake partitions that keep newer rows) are first written to the
session's checkpoint folder, which cuts their lineage from the files about
to be replaced.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.functions import month_key
from aerotide.session import ensure_checkpoint_dir, materialize, new_work_dir
from aerotide.sinks.tables import WRITER_SIZES, overwrite_partitions, partition_columns, settings

# Retention cutoff and lake-archive cutoff used for the bundled tables.
RETENTION_CUTOFF = "2025-07-15 00:00:00"
ARCHIVE_CUTOFF = "2025-10-01 00:00:00"

# Largest number of rows written to one archive file.
ARCHIVE_ROWS_PER_FILE = 100_000


def _instant(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(str(text).replace("Z", "+00:00").replace(" ", "T"))


# Table property that names the folder of a move under way.
MOVE_NOTE = "aerotide.move"

# How the catalog writes a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """Partition specs of a catalog table (metadata only, no data scan)."""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = {}
        for part in row[0].split("/"):
            key, _, value = part.partition("=")
            spec[unquote(key)] = unquote(value)
        out.append(spec)
    return out


def _literal(value: str) -> str:
    if value == NULL_PARTITION:
        return "null"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def drop_partitions(spark: SparkSession, table: str, specs: list[dict[str, str]]) -> None:
    """Drop whole partitions (each spec names every partition column)."""
    for i in range(0, len(specs), 100):
        chunk = specs[i:i + 100]
        clause = ", ".join(
            "PARTITION (" + ", ".join(f"`{k}` = {_literal(v)}" for k, v in spec.items()) + ")" for spec in chunk
        )
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {clause}")


def apply_retention(spark: SparkSession, table: str, cutoff: str = RETENTION_CUTOFF) -> None:
    """Keep only rows with ``event_time >= cutoff`` in a month-partitioned table.

    Months wholly before the cutoff are dropped as partitions; the month that
    holds the cutoff is rewritten without its older rows; later months are
    not touched.
    """
    ensure_checkpoint_dir(spark)
    cut = _instant(cutoff)
    cut_month = cut.year * 100 + cut.month
    specs = partitions(spark, table)
    drop_partitions(spark, table, [s for s in specs if int(s["event_month"]) < cut_month])
    boundary = [s for s in specs if int(s["event_month"]) == cut_month]
    if not boundary or (cut.day == 1 and cut.time() == dt.time(0)):
        return
    current = spark.table(table)
    kept = materialize(current.where(
        (F.col("event_month") == cut_month) & (F.col("event_time") >= F.lit(str(cutoff)).cast("timestamp"))
    ))
    kept_specs = {tuple(sorted(s.items())) for s in partitions_of(kept, [k for k in boundary[0]])}
    overwrite_partitions(kept, table)
    drop_partitions(spark, table, [s for s in boundary if tuple(sorted(s.items())) not in kept_specs])


def partitions_of(df: DataFrame, columns: list[str]) -> list[dict[str, str]]:
    """Distinct partition values present in ``df`` (a bounded set: one row per partition)."""
    return [{c: NULL_PARTITION if r[c] is None else str(r[c]) for c in columns} for r in df.select(*columns).distinct().collect()]


def compact_lake(
    spark: SparkSession,
    live: str,
    archive: str,
    cutoff: str = ARCHIVE_CUTOFF,
    rows_per_file: int = ARCHIVE_ROWS_PER_FILE,
    after_step: Callable[[str], None] | None = None,
) -> None:
    """Move lake rows with ``event_time < cutoff`` from ``live`` into ``archive``.

    The job first writes down what the partitions it touches will hold, in both
    tables, and notes that place in the live table's properties. Only then are
    the archive's partitions replaced, then the live ones, and emptied ones
    dropped. A run that finds such a note completes that move before its own,
    so a stop at any point loses and doubles nothing, however the tables are
    partitioned. At no point is a row in neither table; :func:`lake_view` reads
    both without doubles during the move.

    A live partition that gained rows between a stop and the repeat is reported
    as an error instead of being replaced; lakes partitioned by load have none.
    Archive files hold at most ``rows_per_file`` rows, and a city with many
    rows is spread over several writers. ``after_step`` is called with the name
    of each finished step, for recovery drills.
    """
    done = after_step or (lambda step: None)
    finish_open_move(spark, live, archive, rows_per_file, done)
    plan = new_work_dir(spark, "lake-move")
    if _plan_move(spark, live, archive, cutoff, plan):
        done("planned")
        spark.sql(f"ALTER TABLE {live} SET TBLPROPERTIES ('{MOVE_NOTE}' = '{plan}')")
        done("noted")
        _complete_move(spark, live, archive, plan, rows_per_file, done)


def finish_open_move(spark: SparkSession, live: str, archive: str, rows_per_file: int = ARCHIVE_ROWS_PER_FILE,
                     done: Callable[[str], None] = lambda step: None) -> None:
    """Complete the move that a stopped :func:`compact_lake` left behind, if there is one."""
    found = spark.sql(f"SHOW TBLPROPERTIES {live}").where(F.col("key") == MOVE_NOTE).first()
    if found:
        _complete_move(spark, live, archive, found.value, rows_per_file, done)


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equal partitions; a null value is one of its own."""
    condition = F.lit(True)
    for c in columns:
        condition &= left[c].eqNullSafe(right[c])
    return condition


def _plan_move(spark: SparkSession, live: str, archive: str, cutoff: str, plan: str) -> bool:
    """Write the coming content of all touched partitions under ``plan``; False if there is nothing to move."""
    table, archived = spark.table(live), spark.table(archive)
    old = F.col("event_time") < F.lit(str(cutoff)).cast("timestamp")
    live_parts, archive_parts = partition_columns(spark, live), partition_columns(spark, archive)
    counts = table.groupBy(*live_parts).agg(F.count("*").alias("rows_before"), F.count_if(~old | old.isNull()).alias("rows_after"))
    counts.where("rows_after < rows_before").write.parquet(f"{plan}/touched")
    touched = spark.read.parquet(f"{plan}/touched")
    if touched.isEmpty():
        return False
    moved = table.where(old).select(*archived.columns)
    receiving = moved.groupBy(*archive_parts).agg(F.min("event_time").alias("oldest"))
    received = _same(archived, receiving, archive_parts)
    if "load_id" in archive_parts:
        # A load's partition gains no rows later, so what the archive has of it from here on are copies of these rows.
        received &= archived["event_time"] < receiving["oldest"]
    held = archived.join(receiving, received, "left_semi")
    held.unionByName(moved).write.parquet(f"{plan}/archive")
    table.where(~old | old.isNull()).join(touched, _same(table, touched, live_parts), "left_semi").write.parquet(f"{plan}/live")
    return True


def _complete_move(spark: SparkSession, live: str, archive: str, plan: str, rows_per_file: int, done: Callable[[str], None]) -> None:
    """Bring both tables to the planned content; each step may be repeated."""
    parts = partition_columns(spark, live)
    touched = spark.read.parquet(f"{plan}/touched")
    now = spark.table(live).groupBy(*parts).count()
    changed = touched.join(now, _same(touched, now, parts)).where("count not in (rows_before, rows_after)")
    if not changed.isEmpty():
        raise RuntimeError(f"{live} gained rows in partitions that the move planned under {plan} would replace")
    with settings(spark, **{"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}):
        content = spark.read.schema(spark.table(archive).schema).parquet(f"{plan}/archive")
        overwrite_partitions(content.repartitionByRange("city", "domain", "event_time"), archive)
    done("archived")
    remaining = spark.read.schema(spark.table(live).schema).parquet(f"{plan}/live")
    overwrite_partitions(remaining.repartitionByRange("city", "domain", "event_time"), live)
    done("replaced")
    drop_partitions(spark, live, partitions_of(touched.where("rows_after = 0"), parts))
    done("dropped")
    spark.sql(f"ALTER TABLE {live} UNSET TBLPROPERTIES IF EXISTS ('{MOVE_NOTE}')")


def lake_view(spark: SparkSession, live: str, archive: str, cutoff: str = ARCHIVE_CUTOFF) -> DataFrame:
    """The whole lake across the live table and the archive, split at ``cutoff``."""
    bound = F.lit(str(cutoff)).cast("timestamp")
    return spark.table(live).where(F.col("event_time") >= bound).unionByName(
        spark.table(archive).where(F.col("event_time") < bound)
    )


def create_month_partitioned(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """A managed serving-form table partitioned by ``event_month``."""
    (rows.withColumn("event_month", month_key(F.col("event_time")))
     .repartitionByRange("event_month", "city", "event_time")
     .sortWithinPartitions("event_month", "city", "event_time", "metric")
     .write.partitionBy("event_month").saveAsTable(name))


def create_lake_table(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """A managed lake-form table partitioned by ``city`` and ``domain``."""
    with settings(rows.sparkSession, **WRITER_SIZES):
        rows.repartitionByRange("city", "domain", "event_time").write.partitionBy("city", "domain").saveAsTable(name)
