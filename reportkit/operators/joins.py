"""Dimension joins with a checked broadcast.

Mapping, combo, rule and server tables are dimensions: they stay small while
facts grow. A dimension is broadcast only after its size in bytes has been
measured under a bound; past the bound the join is left to the planner
(sort-merge with AQE skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes a dimension may have, as JSON text, and still be shipped to every executor.
MAX_BROADCAST_BYTES = 64 << 20


def bounded_broadcast(dim: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(dim)`` when its rows take at most ``max_bytes`` as JSON text, else ``dim`` unchanged."""
    size = dim.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("bigint"))).first()[0]
    return F.broadcast(dim) if (size or 0) <= max_bytes else dim


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left", max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension when its size allows."""
    return fact.join(bounded_broadcast(dim, max_bytes), on=on, how=how)
