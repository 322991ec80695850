"""Mapping file and mapping store jobs over a folder of hub tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.uids import stable_uid
from reportkit.operators import mapping_store as MS
from reportkit.operators.ordering import with_position
from reportkit.session import scratch_dir
from reportkit.sources import mapping_files as MF
from reportkit.sources.tables import read_table
from reportkit.sources.workbooks import parse_workbooks


def export_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every mapping as a row of the fixed 13-column mapping file."""
    return MF.export_rows(read_table(spark, base_dir, "mappings"))


EXPORT_MAPPINGS_SQL = """
SELECT coalesce(code, '') AS code, coalesce(what, '') AS what, coalesce(name, '') AS name, coalesce(description, '') AS description,
  coalesce(dataset, '') AS dataset, coalesce(dataelement, '') AS dataelement, coalesce(category_option_combo, '') AS category_option_combo,
  coalesce(category_option, '') AS category_option, coalesce(category_combo, '') AS category_combo, coalesce(instance_name, '') AS instance_name,
  coalesce(source_name, '') AS source_name, coalesce(source_orgunit, '') AS source_orgunit, coalesce(dest_orgunit, '') AS destination_orgunit
FROM mappings
"""


def run_export_mappings(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write every mapping, in ascending id order, as one mapping CSV file in the folder ``path``."""
    MF.write_mapping_csv(MF.export_rows(read_table(spark, base_dir, "mappings").orderBy("id")).coalesce(1), path)


def uploaded_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapping rows of the workbooks that users uploaded, with document, row number and, for a file that can't be read, the error.

    Uploads are kept among the stored documents as base64 text; copies of one document count once.
    """
    documents = read_table(spark, base_dir, "stored_documents").filter(F.col("contract") == "mapping_workbook").dropDuplicates(["document_id"])
    files = documents.select(F.col("document_id").cast("string").alias("path"), F.try_to_binary("body", F.lit("base64")).alias("content"))
    rows = parse_workbooks(files)
    return rows.select(F.col("workbook").cast("bigint").alias("document_id"), *[c for c in rows.columns if c != "workbook"])


IMPORT_COLUMNS = ["code", "source_name", "instance_name", "what", "name", "dataset", "dataelement", "category_option_combo", "source_orgunit", "dest_orgunit"]


def import_mapping_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(inserted, skipped) rows of a mapping file imported into an empty store, first row per key winning."""
    rows = MF.read_mapping_csv(spark, path, with_ordinal=True)
    empty = rows.limit(0).select(*MS.MAPPING_KEY)
    return MS.insert_new(empty, rows)


def mapping_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Round trip: export the mapping table as CSV and import it into an empty store."""
    path = scratch_dir(spark, "mapping-export")
    run_export_mappings(spark, base_dir, path)
    inserted, _ = import_mapping_file(spark, path)
    return inserted.select(*IMPORT_COLUMNS)


MAPPING_IMPORT_SQL = """
WITH w AS (
  SELECT code, source_name, instance_name, what, arg_min({'name': coalesce(name, ''), 'dataset': coalesce(dataset, ''),
    'dataelement': coalesce(dataelement, ''), 'coc': category_option_combo, 'src': coalesce(source_orgunit, ''),
    'dst': coalesce(dest_orgunit, '')}, id) AS r
  FROM mappings GROUP BY code, source_name, instance_name, what
)
SELECT code, source_name, instance_name, what, r.name, r.dataset, r.dataelement,
  CASE WHEN regexp_replace(coalesce(r.coc, ''), '^\\s+|\\s+$', '', 'g') <> '' THEN r.coc END AS category_option_combo,
  r.src AS source_orgunit, r.dst AS dest_orgunit
FROM w
"""


def run_mapping_import(spark: SparkSession, path: str, out_dir: str) -> dict:
    """Import a mapping file into a new store under ``out_dir``; report inserted and skipped counts."""
    inserted, skipped = import_mapping_file(spark, path)
    inserted.drop("_ordinal").write.parquet(out_dir)
    return {"inserted": spark.read.parquet(out_dir).count(), "skipped": skipped.count()}


def run_mapping_append(spark: SparkSession, path: str, table_dir: str, as_of: str) -> dict:
    """Append a mapping file's rows whose key the mapping table in ``table_dir`` lacks; report counts.

    New rows get ids after the greatest one and a stable uid.
    """
    existing = spark.read.parquet(table_dir)
    inserted, skipped = MS.insert_new(existing, MF.read_mapping_csv(spark, path, with_ordinal=True))
    counts = {"skipped": skipped.count()}
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = with_position(inserted.drop("_ordinal"), [F.col(c) for c in MS.MAPPING_KEY], "_n")
    stamp = F.to_timestamp(F.lit(as_of))
    made = {"id": F.lit(top) + F.col("_n"), "uid": stable_uid(*[F.col(c) for c in MS.MAPPING_KEY], namespace="mapping"), "created": stamp, "updated": stamp}
    new = new.withColumns(made)
    columns = [(F.col(f.name) if f.name in new.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in existing.schema]
    counts["inserted"] = new.count()
    new.select(*columns).write.mode("append").parquet(table_dir)
    return counts


def filter_mappings(spark: SparkSession, base_dir: str, source_name: str | None = "budget-feed", what: str | None = "ou") -> DataFrame:
    """Mappings matching optional equality filters, with the filtered total on every row."""
    rows, total = MS.filter_mappings(read_table(spark, base_dir, "mappings"), source_name=source_name, what=what)
    return rows.select("id", "code", "name", "dest_orgunit", F.lit(total).cast("bigint").alias("total"))


FILTER_MAPPINGS_SQL = """
SELECT id, code, name, dest_orgunit, count(*) OVER ()::BIGINT AS total FROM mappings WHERE source_name = 'budget-feed' AND what = 'ou'
"""
