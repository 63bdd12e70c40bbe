"""Session settings and the shared working folder for jobs that write."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC calendar arithmetic, adaptive execution
# (partition coalescing and skew-join splitting), microsecond Parquet
# timestamps so that row-group statistics can skip data on time filters,
# JSON objects with a repeated key read as objects (the last value wins), and
# folders listed by a few hundred tasks rather than one task for each folder,
# of which a lake with many cities has tens of thousands.
SESSION_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume; safe to call repeatedly."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the folder the session names as its checkpoint directory, so every
    executor can reach it. Without one, jobs write under the catalog's
    warehouse folder, which is shared storage on a cluster as well.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/aerotide-work"


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the shared folder only when unset."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    folder = f"{shared_dir(spark).rstrip('/')}/checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def work_database(spark: SparkSession, name: str = "aerotide_work") -> str:
    """A catalog database whose managed tables live under the shared folder."""
    location = f"{shared_dir(spark).rstrip('/')}/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def materialize(df):
    """Write ``df`` to the checkpoint folder and return it with its lineage cut.

    The rows are persisted for the duration of the checkpoint so the plan is
    computed once (a reliable checkpoint otherwise recomputes it to write the
    files), then released; the returned DataFrame reads the written files and
    survives the loss of any executor.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` as a table in the shared folder and return that table.

    What follows reads files that outlive any executor, and several uses of
    the result cost one computation. The files are compressed by column, so
    for large results they take far less disk than a checkpoint.
    """
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
