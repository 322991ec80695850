"""Mapping table maintenance: filtered listings, first-wins inserts and keyed upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAPPING_KEY = ["code", "source_name", "instance_name", "what"]


def filter_mappings(mappings: DataFrame, **filters: str) -> tuple[DataFrame, int]:
    """(matching rows, their count) under optional exact equality filters on mapping columns."""
    cond = F.lit(True)
    for name, value in filters.items():
        if name not in mappings.columns:
            raise ValueError(f"unknown mapping column {name!r}")
        if value is not None:
            cond = cond & (F.col(name) == value)
    rows = mappings.filter(cond)
    return rows, rows.count()


def first_per_key(rows: DataFrame, key: list[str] = MAPPING_KEY, order: str = "_ordinal") -> DataFrame:
    """The first row (by ``order``) of each key."""
    return rows.groupBy(*key).agg(F.min_by(F.struct(*[c for c in rows.columns if c not in key]), F.col(order)).alias("_r")).select(*key, "_r.*")


def insert_new(existing: DataFrame, incoming: DataFrame, key: list[str] = MAPPING_KEY) -> tuple[DataFrame, DataFrame]:
    """(inserted, skipped) incoming rows: a row is inserted unless its key exists or came earlier in the file."""
    ex = existing.select(*key).distinct()
    fresh = incoming.join(ex, key, "left_anti")
    inserted = first_per_key(fresh, key)
    skipped = incoming.join(inserted.select(*key, "_ordinal"), [*key, "_ordinal"], "left_anti")
    return inserted, skipped
