"""Exchange of many small records as a few rows of arrays.

Fingerprint joins move tens of records per kilobyte of text. As rows of their
own, most of their cost is row handling, so a task packs the records of each
target partition into one row of arrays; Spark shuffles those rows, and the
receiving task works on whole NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerotide.llm.text_arrays import mix

TYPES = {"long": np.int64, "int": np.int32}


def packed_schema(fields: dict[str, str]) -> str:
    """Spark schema of packed records with the named fields ('long' or 'int')."""
    return ", ".join(["part int", *(f"{name} array<{kind}>" for name, kind in fields.items())])


def target_part(keys: np.ndarray, parts: int) -> np.ndarray:
    """The partition of each 64-bit key.

    Keys are scrambled first: the smallest of several hashes, as anchors are,
    would mostly fall into the first partition.
    """
    return ((mix(keys.view(np.uint64)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def pack(keys: np.ndarray, parts: int, fields: dict[str, str], records: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per target partition; records with equal 64-bit ``keys`` meet in one partition."""
    part = target_part(keys, parts)
    order = np.argsort(part, kind="stable")
    ids, first = np.unique(part[order], return_index=True)
    offsets = np.append(first, len(order)).astype(np.int32)
    arrays = [pa.array(ids.astype(np.int32))]
    for name, kind in fields.items():
        values = pa.array(np.ascontiguousarray(records[name][order]).astype(TYPES[kind], copy=False))
        arrays.append(pa.ListArray.from_arrays(pa.array(offsets), values))
    return pa.RecordBatch.from_arrays(arrays, ["part", *fields])


def unpack(batches: Iterator[pa.RecordBatch], fields: dict[str, str]) -> dict[str, np.ndarray]:
    """All records of a partition, as one array per field."""
    found: dict[str, list[np.ndarray]] = {name: [np.zeros(0, TYPES[kind])] for name, kind in fields.items()}
    for batch in batches:
        for name in fields:
            found[name].append(batch.column(name).flatten().to_numpy(zero_copy_only=False))
    return {name: np.concatenate(some) for name, some in found.items()}


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Marks the first record of each group of equal keys, in sorted records."""
    fresh = np.zeros(len(keys[0]), bool)
    fresh[:1] = True
    for key in keys:
        fresh[1:] |= key[1:] != key[:-1]
    return fresh


def partitions(frame: DataFrame) -> int:
    """The session's number of shuffle partitions, which is to grow with the data."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def exchange(packed: DataFrame, parts: int, fields: dict[str, str],
             work: Callable[[dict[str, np.ndarray]], pa.RecordBatch], schema: str) -> DataFrame:
    """Bring the records of each partition together and let ``work`` turn them into rows."""

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield work(unpack(batches, fields))

    return packed.repartitionById(parts, "part").mapInArrow(receive, schema)
