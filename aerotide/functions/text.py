"""City-name normalisation.

Spark has no Unicode normalisation function, so this is the one Python helper
in the column layer: an Arrow-batched pandas UDF, applied to distinct names
only where possible.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalize_name(name: str | None) -> str | None:
    """NFC form, surrounding white space removed, lower case."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().lower()


@pandas_udf(StringType())
def _normalize_city_udf(names: pd.Series) -> pd.Series:
    return names.map(normalize_name, na_action="ignore")


def normalize_city(city: Column) -> Column:
    """Column form of :func:`normalize_name`."""
    return _normalize_city_udf(city)
