"""Landed report bodies: parse once, keep the document as a variant.

A body is well-formed when it is exactly one JSON object with unique keys.
Spark's JSON parser rejects duplicate keys but stops after the first value,
so the body is parsed inside an array with a trailing marker: trailing text,
a second value or a broken tail all make the marker disappear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportkit.functions.columns import materialize

# Marker appended after the body; a body only ends cleanly if it comes back.
END_MARKER = "__reportkit_end_of_body__"

# Reports that one task parses and takes apart.
REPORTS_PER_TASK = 20_000

HEADER_FIELDS = [("orgUnit", "org_unit"), ("orgUnitName", "org_unit_name"), ("period", "period"), ("dataSet", "data_set")]


def json_kind(v: Column) -> Column:
    """JSON type of a variant: string, number, boolean, null, object, array; NULL when absent.

    Objects and arrays are recognised by a shallow cast (keys or elements stay
    variants), so large documents are never walked in full.
    """
    scalar = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit("object"))
        .when(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit("array"))
        .when(scalar == "STRING", F.lit("string"))
        .when(scalar == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def wrap_body(body: Column) -> Column:
    """The body parsed inside ``[body, marker]``; NULL when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END_MARKER}"]')))


def unwrap_value(wrapped: Column) -> Column:
    """The single JSON value of a wrapped parse, or NULL when text trails it or it is invalid."""
    ended = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_MARKER)) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(ended, F.try_variant_get(wrapped, "$[0]", "variant"))


def unwrap_body(wrapped: Column) -> tuple[Column, Column]:
    """(document variant or NULL, well_formed flag) from a wrapped parse."""
    doc = F.try_variant_get(wrapped, "$[0]", "variant")
    ended = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_MARKER)) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    well_formed = F.coalesce(ended & (json_kind(doc) == "object"), F.lit(False))
    return F.when(well_formed, doc), well_formed


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission_id: rows landed twice under one id are copies.

    A report takes many times its landed size once it is parsed and its values are rows, so reports are
    dealt out by number: a task has about ``REPORTS_PER_TASK`` of them however many there are.
    """
    if not submissions.isStreaming:
        parts = max(submissions.sparkSession.sparkContext.defaultParallelism, -(-submissions.count() // REPORTS_PER_TASK))
        submissions = submissions.repartition(parts, "submission_id")
    return submissions.dropDuplicates(["submission_id"])


def parse_submissions(submissions: DataFrame, dedupe: bool = True) -> DataFrame:
    """Submissions with ``doc`` (variant or NULL) and ``well_formed`` added.

    The body is parsed exactly once per row (see
    :func:`reportkit.functions.columns.materialize`).
    """
    base = distinct_submissions(submissions) if dedupe else submissions
    wrapped = materialize(base, _wrapped=wrap_body(F.col("body")))
    doc, well_formed = unwrap_body(F.col("_wrapped"))
    return materialize(wrapped, doc=doc, well_formed=well_formed).drop("_wrapped")


def field(doc: Column, name: str) -> Column:
    """Top-level member ``name`` of a document as a variant (NULL when absent)."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def string_field(doc: Column, name: str) -> Column:
    """Top-level member as text when it is a JSON string, else NULL."""
    v = field(doc, name)
    return F.when(json_kind(v) == "string", F.try_variant_get(v, "$", "string"))


def data_values(doc: Column) -> Column:
    """The dataValues object as map<string, variant>; NULL unless it is an object."""
    v = field(doc, "dataValues")
    return F.when(json_kind(v) == "object", F.try_variant_get(v, "$", "map<string,variant>"))


def read_submissions(submissions: DataFrame) -> DataFrame:
    """Typed header fields of each distinct submission, malformed bodies marked.

    Fields hold the body's value when it is a JSON string; ``value_count`` is
    the number of dataValues keys when that member is an object.
    """
    parsed = parse_submissions(submissions)
    doc = F.col("doc")
    return parsed.select(
        "submission_id",
        "received_at",
        "source_app",
        "well_formed",
        *[string_field(doc, src).alias(dst) for src, dst in HEADER_FIELDS],
        F.size(data_values(doc)).cast("int").alias("value_count"),
    ).withColumn("value_count", F.when(F.col("value_count") >= 0, F.col("value_count")))


def malformed_submissions(submissions: DataFrame) -> DataFrame:
    """Submissions whose body is not one JSON object with unique keys, raw text kept."""
    return parse_submissions(submissions).filter(~F.col("well_formed")).select("submission_id", "received_at", "source_app", "body")
