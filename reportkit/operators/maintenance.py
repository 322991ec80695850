"""Keep stored tables up to date: upserts that count what they do, purges by partition, and paging by key.

Tables are never changed in place. An upsert writes a new table; a purge writes what is left of
the partitions that it touches, to be read over the old table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reportkit.operators.routing import upsert_by_key


def write_upsert(existing: DataFrame, incoming: DataFrame, key: str, path: str, insert: bool = True) -> dict[str, int]:
    """Write ``existing`` with ``incoming`` rows upserted by ``key`` into the new folder ``path``.

    Returns how many rows were inserted, updated and left unchanged, counted while they are written. See
    :func:`~reportkit.operators.routing.upsert_by_key` for the rules.
    """
    counts = Observation()
    rows = upsert_by_key(existing, incoming, key, insert)
    rows = rows.observe(counts, *[F.count_if(F.col("action") == action).alias(action) for action in ("inserted", "updated", "unchanged")])
    rows.drop("action").write.parquet(path)
    return counts.get


def _in_partitions(partition: str, values: list) -> Column:
    """Whether a row is in one of these partitions; written so that the scan reads no others."""
    known = F.col(partition).isin([v for v in values if v is not None])
    return F.coalesce(known, F.lit(False)) | F.col(partition).isNull() if None in values else F.coalesce(known, F.lit(False))


def purge_partitions(table: DataFrame, partition: str, doomed: Column, path: str) -> dict[str, int]:
    """Delete ``doomed`` rows from a table that is stored by ``partition``.

    Only partitions that hold such rows are rewritten, into the new folder ``path``; all others keep their
    files. Returns the number of rows removed and of partitions rewritten. :func:`read_purged` reads the
    table as it is afterwards.
    """
    doomed = F.coalesce(doomed, F.lit(False))
    hit = table.filter(doomed).groupBy(partition).agg(F.count("*").alias("removed"))
    hit.coalesce(1).write.parquet(f"{path}/replaced")
    touched = table.sparkSession.read.parquet(f"{path}/replaced").collect()
    table.filter(_in_partitions(partition, [r[partition] for r in touched]) & ~doomed).write.partitionBy(partition).parquet(f"{path}/rows")
    return {"removed": sum(r["removed"] for r in touched), "rewritten": len(touched)}


def read_purged(spark: SparkSession, table: DataFrame, partition: str, path: str) -> DataFrame:
    """The table after :func:`purge_partitions`: its untouched partitions, and the rewritten ones from ``path``."""
    replaced = [r[partition] for r in spark.read.parquet(f"{path}/replaced").collect()]
    left = spark.read.schema(table.schema).parquet(f"{path}/rows")
    return table.filter(~_in_partitions(partition, replaced)).unionByName(left)


def page_after(rows: DataFrame, order: list[tuple[str, str]], key: str, size: int, after: dict | None = None, allowed: list[str] | None = None) -> DataFrame:
    """The next ``size`` rows in ``order``, a list of (field, 'asc' or 'desc'), after the row ``after``.

    ``after`` is the last row of the page before, or None for the first page. Rows that are equal in all fields
    follow in the order of the unique column ``key``. NULL is greater than any value. Pages start at a
    value instead of skipping rows, so a late one costs no more than the first: each task keeps its best
    ``size`` rows and only those are merged. Fields outside ``allowed`` (all columns by default) are refused.
    """
    for name, direction in order:
        if name not in (allowed or rows.columns) or direction not in ("asc", "desc"):
            raise ValueError(f"cannot sort by {name!r} {direction!r}")
    fields = [*order, *([] if key in dict(order) else [(key, "asc")])]
    if after is not None:
        later, equal = F.lit(False), F.lit(True)
        for name, direction in fields:
            column, value = F.col(name), after[name]
            if direction == "asc":
                beyond = F.lit(False) if value is None else (column > F.lit(value)) | column.isNull()
            else:
                beyond = column.isNotNull() if value is None else column < F.lit(value)
            later = later | equal & F.coalesce(beyond, F.lit(False))
            equal = equal & column.eqNullSafe(F.lit(value))
        rows = rows.filter(later)
    return rows.orderBy(*[F.col(n).asc_nulls_last() if d == "asc" else F.col(n).desc_nulls_first() for n, d in fields]).limit(size)
