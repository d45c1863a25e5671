"""Grouping of many small records by a 64-bit key, packed so that a shuffle moves arrays instead of rows.

A task splits its records by key into shards and sends each shard as one row of
binary columns. All records of one key meet in one shard, and a shard holds an
even share of the keys, so its size depends on the number of shards alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def shard_count(spark: SparkSession) -> int:
    """Two shards for each shuffle partition, the setting that follows the size of the data."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts keys of one shard together, keeping their order within it, and the shards' bounds in it."""
    shard = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.uint16 if shards < 2**16 else np.uint32)
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1))


def packed(shards: int, bounds: np.ndarray, columns: dict[str, tuple[np.ndarray, np.ndarray | None]]) -> pa.RecordBatch:
    """One row per non-empty shard. A column is an ordered array and its own bounds, or None for the common ones."""
    held = [k for k in range(shards) if bounds[k] < bounds[k + 1]]
    arrays = [pa.array(held, pa.int32())]
    for values, own in columns.values():
        at = bounds if own is None else own
        arrays.append(pa.array([values[at[k]:at[k + 1]].tobytes() for k in held], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["shard", *columns])


def unpacked(table: pa.Table, name: str, kind) -> np.ndarray:
    """The column's arrays of all rows behind each other."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in table.column(name)]
    return np.concatenate(parts) if parts else np.zeros(0, kind)
