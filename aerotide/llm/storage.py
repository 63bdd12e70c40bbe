"""Keys of rows and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerotide.session import stored


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a document row, the same for repeated rows only.

    It also tells apart rows that share an id or have none.
    """
    return F.xxhash64(F.col(doc_id), F.col(text))
