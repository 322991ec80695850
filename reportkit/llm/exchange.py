"""Move many small numeric records between tasks as packed binary columns.

Corpus-wide statistics over word runs have one record for nearly every word. As rows of a
shuffle they would cost far more than their content, so a task packs the records of each range
of keys into one row, and Spark groups and shuffles those rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Records a task packs at a time: bounds the memory of a Python worker.
FLUSH_RECORDS = 2_000_000


def key_ranges(spark: SparkSession) -> int:
    """How many ranges the 64-bit keys are cut into: four for each shuffle partition.

    Raise ``spark.sql.shuffle.partitions`` with the data; a range has to fit one task's memory.
    """
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on: what hardly changes compresses well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes() if values.itemsize else b""


def pack(keys: np.ndarray, columns: dict[str, np.ndarray], ranges: int) -> Iterator[pa.RecordBatch]:
    """One row for each range of keys that occurs: `part`, and each column's values as binary, in their order."""
    if not len(keys):
        return
    part = (((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.uint32)
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(part)]))
    arrays = [pa.array(part[cuts[:-1]].astype(np.int32))]
    for values in columns.values():
        values = np.ascontiguousarray(values[order])
        arrays.append(pa.array([_planes(values[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()))
    yield pa.RecordBatch.from_arrays(arrays, ["part", *columns])


def unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """All values of a packed column, one row after another."""
    size = np.dtype(dtype).itemsize
    parts = [np.frombuffer(x, np.uint8).reshape(size, -1).T.copy().view(dtype).reshape(-1) for x in column.to_pylist() if x]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)
