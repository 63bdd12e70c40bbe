"""Time expressions: ISO-8601 parsing in UTC, day and month buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time as the feeds send it: seconds and fraction optional,
# optional 'Z' or +HH:MM / -HH:MM offset. No offset means UTC.
ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
)


def iso_instant_ok(text: Column) -> Column:
    """True when ``text`` is an ISO-8601 instant that parses to a real time."""
    return text.isNotNull() & text.rlike(ISO_INSTANT_PATTERN) & parse_iso_instant(text).isNotNull()


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO-8601 instant to a UTC timestamp, keeping microseconds.

    Spark's own string-to-timestamp cast needs seconds when an offset follows,
    so a missing ``:ss`` is filled in first. Invalid text gives NULL; callers
    that must reject bad input check :func:`iso_instant_ok`.
    """
    padded = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(Z|[+-]|$)", "$1:00$2")
    well_formed = text.rlike(ISO_INSTANT_PATTERN)
    return F.when(well_formed, padded.try_cast("timestamp"))


def day_of(ts: Column) -> Column:
    """UTC calendar day of a timestamp (the session runs in UTC)."""
    return F.to_date(ts)


def month_key(ts: Column) -> Column:
    """Month key ``year * 100 + month`` as an int, e.g. 202601."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")
