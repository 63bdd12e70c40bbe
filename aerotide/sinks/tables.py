"""Writes to Parquet folders and catalog tables that replace whole partitions or append."""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sizes of the tasks of a partitioned write, for adaptive execution. Such a write takes time for each
# folder, however small, so even little data is spread over all cores. A task sorts its rows by folder;
# compressed rows take many times their size in memory then, so large data goes to more tasks.
WRITER_SIZES = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def append(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Rewriting the same rows again leaves one copy, which makes a retried
    write idempotent. ``fmt`` may name another file format with dynamic
    partition overwrite, such as ``delta`` when its package is installed.
    """
    with settings(df.sparkSession, **WRITER_SIZES):
        (df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).save(path))


@contextmanager
def settings(spark: SparkSession, **changed: str):
    """Session settings for one statement (``insertInto`` reads them, not writer options)."""
    previous = {k: spark.conf.get(k, None) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of a catalog table that are present in ``df``; the catalog learns new ones."""
    spark = df.sparkSession
    with settings(spark, **{"spark.sql.sources.partitionOverwriteMode": "dynamic"}, **WRITER_SIZES):
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder of a catalog table."""
    return spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Location'").first().data_type


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def in_partitions(rows: DataFrame, partitions: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` of the given partitions (or, by an anti-join, of others); a null value is a partition of its own."""
    named = partitions.toDF(*[f"{c}_listed" for c in partitions.columns])
    return rows.join(named, reduce(and_, [F.col(c).eqNullSafe(F.col(f"{c}_listed")) for c in partitions.columns]), how)


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
