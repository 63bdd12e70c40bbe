"""Live aggregates over the feed topics, kept up to date from the stream.

Each job decodes the topic stream, reduces every micro-batch to partial
aggregates and merges them into a keyed result table
(:mod:`aerotide.streaming.merge`). The returned DataFrame reads that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.functions import day_of
from aerotide.operators import messages
from aerotide.session import new_work_dir
from aerotide.sinks.tables import replace_partitions
from aerotide.sources.tables import read_table, table_path
from aerotide.sources.topic import table_pattern, topic_stream
from aerotide.specs import topic_pipelines
from aerotide.streaming.merge import MergedAggregate, partial_schema, read_result, run_merged

# Instant the streaming KPI cards look back from (one day), for the bundled topic log.
STREAM_KPI_AS_OF = "2026-02-01 00:00:00"

HOUR_MICROS = 3_600_000_000.0
LATE_AFTER_HOURS = 24


def _stream(spark: SparkSession, base: str, topics: tuple[str, ...]) -> DataFrame:
    return topic_stream(spark, table_pattern(table_path(base, "topic_messages")), topics)


def _narrow(col: str = "value") -> F.Column:
    return F.col(col).cast("float").cast("double")


def _run(spark: SparkSession, base: str, topics: tuple[str, ...], prepare, spec: MergedAggregate,
         purpose: str) -> DataFrame:
    root = new_work_dir(spark, purpose)
    source = _stream(spark, base, topics)
    run_merged(spark, source, prepare, spec, f"{root}/result", f"{root}/checkpoint")
    sample = prepare(spark.createDataFrame([], source.schema))
    return read_result(spark, f"{root}/result", spec, partial_schema(spark, sample, spec))


def _decoded(batch: DataFrame, topics: tuple[str, ...]) -> DataFrame:
    return messages.decode(batch, topics=topics)


def _mean(sum_col: str, count_col: str) -> F.Column:
    return F.when(F.col(count_col) > 0, F.col(sum_col) / F.col(count_col))


# ------------------------------------------------------ daily temperature


def stream_daily_avg_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean temperature per city, from the hourly weather topic, every delivery counting."""
    topics = ("hourly_weather_raw",)

    def prepare(batch):
        return _decoded(batch, topics).where(F.col("metric") == "temperature_c").withColumn(
            "day", day_of("event_time"))

    spec = MergedAggregate(
        keys=("day", "city"), partition="day",
        partials={"_sum": (_narrow(), "sum"), "_n": (F.lit(1).cast("bigint"), "sum")},
        finish=lambda t: t.select("day", "city", _mean("_sum", "_n").alias("avg_temperature_c")),
    )
    return _run(spark, base, topics, prepare, spec, "stream-daily-temperature")


# --------------------------------------------------------------- KPI cards


def stream_current_kpis(spark: SparkSession, base: str, as_of: str = STREAM_KPI_AS_OF) -> DataFrame:
    """Per-city maxima of temperature, humidity and wind since ``as_of`` minus a day."""
    topics = ("current_weather_raw",)
    lower = F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 1 DAY")

    def prepare(batch):
        return _decoded(batch, topics).where(F.col("event_time") >= lower).withColumn(
            "_bucket", F.pmod(F.hash("city"), F.lit(64)))

    metrics = ("temperature_c", "humidity_pct", "wind_speed_kmh")
    spec = MergedAggregate(
        keys=("_bucket", "city"), partition="_bucket",
        partials={m: (F.when(F.col("metric") == m, _narrow()), "max") for m in metrics},
        finish=lambda t: t.select("city", *metrics),
    )
    return _run(spark, base, topics, prepare, spec, "stream-current-kpis")


# ----------------------------------------------------------------- heat map


def stream_air_quality_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Per day and city, mean PM2.5 and ozone from the air-quality topic."""
    topics = ("air_quality_raw",)

    def prepare(batch):
        return _decoded(batch, topics).withColumn("day", day_of("event_time"))

    def of(metric):
        return F.when(F.col("metric") == metric, _narrow())

    spec = MergedAggregate(
        keys=("day", "city"), partition="day",
        partials={
            "_pm_sum": (of("pm2_5"), "sum"), "_pm_n": (F.when(F.col("metric") == "pm2_5", 1).cast("bigint"), "sum"),
            "_oz_sum": (of("ozone"), "sum"), "_oz_n": (F.when(F.col("metric") == "ozone", 1).cast("bigint"), "sum"),
        },
        finish=lambda t: t.select("day", "city", _mean("_pm_sum", "_pm_n").alias("avg_pm2_5"),
                                  _mean("_oz_sum", "_oz_n").alias("avg_ozone")),
    )
    return _run(spark, base, topics, prepare, spec, "stream-air-heatmap")


# --------------------------------------------------------------- run counts


def stream_run_counts(spark: SparkSession, base: str) -> DataFrame:
    """Decoded messages per (pipeline, run_id, shard) and the last offset seen."""
    topics = messages.FEED_TOPICS
    topic_map = topic_pipelines(read_table(spark, base, "feed_metrics"))

    def prepare(batch):
        return _decoded(batch, topics).join(F.broadcast(topic_map), "topic").withColumn(
            "shard", F.col("partition"))

    spec = MergedAggregate(
        keys=("pipeline", "run_id", "shard"), partition="pipeline",
        partials={"message_count": (F.lit(1).cast("bigint"), "sum"), "last_offset": (F.col("offset"), "max")},
        finish=lambda t: t.select("pipeline", "run_id", F.col("shard").cast("int"), "message_count", "last_offset"),
    )
    return _run(spark, base, topics, prepare, spec, "stream-run-counts")


# ---------------------------------------------------------- latest readings


def stream_latest_readings(spark: SparkSession, base: str) -> DataFrame:
    """Latest version of every reading from the hourly weather and air-quality topics.

    The latest version is the greatest (ingested_at, value); re-sent past
    days replace older versions however old their event time. Each batch is
    reduced to its own best version and delivery count per reading, then
    merged into the result table partitioned by the reading's event day, so
    only the days a batch touches are rewritten and the engine keeps no
    per-reading state: what is kept is bounded by what arrives per ingest.
    """
    topics = ("hourly_weather_raw", "air_quality_raw")

    def prepare(batch):
        return _decoded(batch, topics).withColumn("_day", day_of("event_time"))

    spec = MergedAggregate(
        keys=("_day", "city", "event_time", "metric"), partition="_day",
        partials={
            "_best": (F.struct("ingested_at", "value", "unit", "run_id"), "max"),
            "deliveries": (F.lit(1).cast("bigint"), "sum"),
        },
        finish=lambda t: t.select(
            "city", "event_time", "metric", F.col("_best.value").alias("value"), F.col("_best.unit").alias("unit"),
            F.col("_best.ingested_at").alias("ingested_at"), F.col("_best.run_id").alias("run_id"), "deliveries"),
    )
    return _run(spark, base, topics, prepare, spec, "stream-latest-readings")


# --------------------------------------------------------------- monitoring


def stream_table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per feed topic: messages that decode and messages rejected."""
    topics = messages.FEED_TOPICS

    def prepare(batch):
        return messages.classify(messages.feed_messages(batch, topics))

    spec = MergedAggregate(
        keys=("topic",), partition="topic",
        partials={"loaded": (F.col("reason").isNull().cast("bigint"), "sum"),
                  "rejected": (F.col("reason").isNotNull().cast("bigint"), "sum")},
        finish=lambda t: t.select("topic", "loaded", "rejected"),
    )
    return _run(spark, base, topics, prepare, spec, "stream-table-counts")


def stream_late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per topic and ingest day: records, late records, forecasts and the largest lag."""
    topics = messages.FEED_TOPICS
    lag_hours = (F.unix_micros("ingested_at") - F.unix_micros("event_time")) / F.lit(HOUR_MICROS)

    def prepare(batch):
        return _decoded(batch, topics).withColumn("ingest_day", day_of("ingested_at")).withColumn("_lag", lag_hours)

    spec = MergedAggregate(
        keys=("topic", "ingest_day"), partition="topic",
        partials={
            "records": (F.lit(1).cast("bigint"), "sum"),
            "late_records": ((F.col("_lag") > LATE_AFTER_HOURS).cast("bigint"), "sum"),
            "forecast_records": ((F.col("event_time") > F.col("ingested_at")).cast("bigint"), "sum"),
            "max_lag_hours": (F.col("_lag").cast("double"), "max"),
        },
        finish=lambda t: t.select("topic", "ingest_day", "records", "late_records", "forecast_records",
                                  "max_lag_hours"),
    )
    return _run(spark, base, topics, prepare, spec, "stream-late-arrivals")


# --------------------------------------------------------------- quarantine


def stream_message_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejected messages of all feed topics, routed to a quarantine table as they arrive."""
    topics = messages.FEED_TOPICS
    root = new_work_dir(spark, "stream-quarantine")
    path = f"{root}/quarantine"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rejected = messages.quarantine(batch, topics=topics, keep_raw=True).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint"))
        replace_partitions(rejected, path, ("batch_id",))

    spark.createDataFrame([], "topic string, partition int, offset bigint, reason string, raw_value binary, "
                              "batch_id bigint").write.mode("append").partitionBy("batch_id").parquet(path)
    query = (_stream(spark, base, topics).writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("topic string, partition int, offset bigint, reason string, raw_value binary, "
                             "batch_id bigint").parquet(path).drop("batch_id")


# ------------------------------------------------------------ wide pivot


def stream_hourly_weather_wide(spark: SparkSession, base: str) -> DataFrame:
    """One row per city and hour with each weather metric's latest value, from the topic.

    Values are narrowed to float as the serving table stores them; a re-sent
    hour replaces an older version of a metric however old the hour is.
    """
    topics = ("hourly_weather_raw",)
    metrics = ("temperature_c", "humidity_pct", "wind_speed_kmh", "precipitation_mm", "surface_pressure_hpa")

    def prepare(batch):
        return (_decoded(batch, topics).where(F.col("metric").isin(*metrics))
                .withColumn("_day", day_of("event_time")).withColumn("value", _narrow()))

    spec = MergedAggregate(
        keys=("_day", "city", "event_time"), partition="_day",
        partials={f"_{m}": (F.when(F.col("metric") == m, F.struct("ingested_at", "value")), "max") for m in metrics},
        finish=lambda t: t.select("city", "event_time", *[F.col(f"_{m}.value").alias(m) for m in metrics]),
    )
    return _run(spark, base, topics, prepare, spec, "stream-hourly-wide")
