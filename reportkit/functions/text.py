"""String helpers that stay inside Spark's expression engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column | str) -> Column:
    """Trim all white space (spaces, tabs, line breaks), not only spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def norm_code(col: Column | str) -> Column:
    """Lookup form of a code: white space trimmed, lower-cased."""
    return F.lower(strip_ws(col))


def blank_to_null(col: Column | str) -> Column:
    """NULL for NULL or the empty string, the value otherwise (white space is kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != F.lit(""), c)


def first_non_blank(*cols: Column | str) -> Column:
    """First argument that is neither NULL nor ''."""
    return F.coalesce(*[blank_to_null(c) for c in cols])
