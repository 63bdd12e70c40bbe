"""Feed specifications.

A feed is described by its rows in the ``feed_metrics`` table: one row per
collected API field, giving the JSON block that holds it (``current`` or
``hourly``), the stored metric name, the domain and source tags, the topic
and serving table, and the request window. Adding a feed means adding rows;
no code changes.

The spec table is configuration (one row per field of each feed), so it is
read to the driver; everything it describes runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Order in which API fields are listed in a request.
FIELD_ORDER = (
    "temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation", "surface_pressure",
    "pm2_5", "pm10", "ozone", "nitrogen_dioxide", "sulphur_dioxide",
)


@dataclass(frozen=True)
class FeedSpec:
    pipeline: str
    block: str
    fields: tuple[tuple[str, str], ...]  # (api_field, metric), in request order
    domain: str
    source: str
    topic: str
    serving_table: str
    past_days: int | None
    forecast_days: int | None

    @property
    def api_fields(self) -> tuple[str, ...]:
        return tuple(a for a, _ in self.fields)

    @property
    def lake_suffix(self) -> str:
        return self.pipeline.removesuffix("_pipeline")


class UnknownFeed(KeyError):
    """Raised for a pipeline name with no spec rows."""


class FeedSpecs(dict):
    def require(self, pipeline: str) -> FeedSpec:
        """The spec of ``pipeline``; an unknown name raises :class:`UnknownFeed`."""
        if pipeline not in self:
            raise UnknownFeed(f"no feed_metrics rows for pipeline {pipeline!r}")
        return self[pipeline]


def _field_rank(api_field: str) -> tuple[int, str]:
    return (FIELD_ORDER.index(api_field) if api_field in FIELD_ORDER else len(FIELD_ORDER), api_field)


def feed_specs(feed_metrics: DataFrame) -> FeedSpecs:
    """All feeds described by the spec table, keyed by pipeline name."""
    rows = feed_metrics.select(
        "pipeline", "block", "api_field", "metric", "domain", "source", "topic", "serving_table",
        "past_days", "forecast_days",
    ).distinct().collect()
    by_pipeline: dict[str, list] = {}
    for r in rows:
        by_pipeline.setdefault(r["pipeline"], []).append(r)
    specs = FeedSpecs()
    for pipeline, rs in by_pipeline.items():
        rs = sorted(rs, key=lambda r: _field_rank(r["api_field"]))
        first = rs[0]
        specs[pipeline] = FeedSpec(
            pipeline=pipeline,
            block=first["block"],
            fields=tuple((r["api_field"], r["metric"]) for r in rs),
            domain=first["domain"],
            source=first["source"],
            topic=first["topic"],
            serving_table=first["serving_table"],
            past_days=first["past_days"],
            forecast_days=first["forecast_days"],
        )
    return specs


def topic_pipelines(feed_metrics: DataFrame) -> DataFrame:
    """(topic, pipeline): one row per feed, small enough to broadcast."""
    return feed_metrics.select("topic", "pipeline").distinct()
