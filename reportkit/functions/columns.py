"""Column plumbing shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, **cols: Column) -> DataFrame:
    """Add expensive columns computed once per row, behind a generator.

    Catalyst pushes filters below projections by substituting each column's
    defining expression into the filter. For costly expressions (JSON parsing,
    variant walks) referenced many times that multiplies the work. Columns
    produced by ``inline`` of a one-element array are generator outputs, which
    filters can reference but not re-derive.
    """
    keep = [F.col(f"`{c}`") for c in df.columns if c not in cols]
    return df.select(*keep, F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in cols.items()]))))
