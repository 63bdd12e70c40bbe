"""Column expressions shared by the jobs (all JVM-side except city names)."""

from aerotide.functions.time import day_of, month_key, parse_iso_instant, iso_instant_ok
from aerotide.functions.text import normalize_city

__all__ = ["day_of", "month_key", "parse_iso_instant", "iso_instant_ok", "normalize_city"]
