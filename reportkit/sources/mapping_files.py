"""Mapping files: the fixed 13-column CSV export and tolerant import.

Headers are matched after trimming and lower-casing, in any order; an absent
column reads as ''; a blank category option combo reads as NULL; both
org-unit columns are read. Files are written and read by Spark in parallel,
one part file per task, each with its own header row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The mapping file's columns, in file order.
FILE_COLUMNS = [
    "code",
    "what",
    "name",
    "description",
    "dataset",
    "dataelement",
    "category_option_combo",
    "category_option",
    "category_combo",
    "instance_name",
    "source_name",
    "source_orgunit",
    "destination_orgunit",
]

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_rows(mappings: DataFrame) -> DataFrame:
    """Mappings as file rows: 13 columns in file order, NULL written as ''."""
    cols = [F.coalesce(F.col("dest_orgunit" if c == "destination_orgunit" else c), F.lit("")).alias(c) for c in FILE_COLUMNS]
    return mappings.select(*cols)


def write_mapping_csv(rows: DataFrame, path: str) -> None:
    """Write file rows as CSV with a header, quoting values that need it."""
    rows.write.options(**CSV_OPTIONS).csv(path)


def read_mapping_csv(spark: SparkSession, path: str, with_ordinal: bool = False) -> DataFrame:
    """Read mapping CSV files into mapping rows (``dest_orgunit`` for the destination column).

    With ``with_ordinal``, adds ``_ordinal`` = (file, position) so callers can
    tell which of two rows came first in the file.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("emptyValue", "").option("inferSchema", "false").csv(path)
    by_name = {}
    for c in raw.columns:
        by_name.setdefault(c.strip().lower(), c)
    if "destination_orgunit" not in by_name and "dest_orgunit" in by_name:
        by_name["destination_orgunit"] = by_name["dest_orgunit"]
    out = []
    for c in FILE_COLUMNS:
        # A CSV field is never NULL: an empty unquoted field is ''.
        src = F.coalesce(F.col(f"`{by_name[c]}`"), F.lit("")) if c in by_name else F.lit("")
        if c == "category_option_combo":
            src = F.when(F.regexp_replace(src, r"^\s+|\s+$", "") != "", src)
        out.append(src.alias("dest_orgunit" if c == "destination_orgunit" else c))
    if with_ordinal:
        out.append(F.struct(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("pos")).alias("_ordinal"))
    return raw.select(*out)
