"""Aggregate report intake: validate submissions, recode their data values, nest value sets.

Work is per submission: documents are parsed once, the dataValues object is
exploded into (key, value) rows, and keys are recoded by an equi-join to the
(small, broadcast) mapping lookup. Only the value-set nesting regroups rows,
by submission_id, which is evenly spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportkit.functions.columns import materialize
from reportkit.functions.periods import PERIOD_PATTERN, period_days_of
from reportkit.functions.values import render_variant
from reportkit.operators.joins import bounded_broadcast
from reportkit.operators.mapping import report_code_lookup
from reportkit.operators.ordering import batch_numbers
from reportkit.sources.submissions import data_values, field, json_kind, parse_submissions, string_field

# Identifier of an org unit or data set: a letter then ten letters or digits.
UID_PATTERN = r"^[A-Za-z][A-Za-z0-9]{10}\z"


def validation_errors(doc: Column) -> Column:
    """Sorted error codes of a well-formed document against the intake contract."""
    checks = []
    for name, pattern in (("orgUnit", UID_PATTERN), ("period", PERIOD_PATTERN), ("dataSet", UID_PATTERN)):
        kind = json_kind(field(doc, name))
        text = F.try_variant_get(field(doc, name), "$", "string")
        checks.append(
            F.when(kind.isNull(), F.lit(f"missing:{name}"))
            .when(kind != "string", F.lit(f"type:{name}"))
            .when(~F.regexp_like(text, F.lit(pattern)), F.lit(f"pattern:{name}"))
        )
    dv_kind = json_kind(field(doc, "dataValues"))
    checks.append(F.when(dv_kind.isNull(), F.lit("missing:dataValues")).when(dv_kind != "object", F.lit("type:dataValues")))
    name_kind = json_kind(field(doc, "orgUnitName"))
    checks.append(F.when(name_kind.isNotNull() & (name_kind != "string"), F.lit("type:orgUnitName")))
    return F.array_sort(F.array_compact(F.array(*checks)))


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """Each distinct submission with its sorted error list and a validity flag."""
    parsed = parse_submissions(submissions)
    errors = F.when(F.col("well_formed"), validation_errors(F.col("doc"))).otherwise(F.array(F.lit("malformed")))
    return materialize(parsed, errors=errors).withColumn("valid", F.size("errors") == 0)


def valid_submissions(submissions: DataFrame) -> DataFrame:
    """Distinct, well-formed, valid submissions with their header fields and dataValues map."""
    return report_fields(validate_submissions(submissions).filter(F.col("valid")))


def report_fields(checked: DataFrame, *keep: str) -> DataFrame:
    """Header fields and dataValues map of checked submissions, beside the columns ``keep``."""
    return checked.select(
        "submission_id",
        "received_at",
        "source_app",
        *keep,
        string_field(F.col("doc"), "orgUnit").alias("org_unit"),
        string_field(F.col("doc"), "period").alias("period"),
        string_field(F.col("doc"), "dataSet").alias("data_set"),
        data_values(F.col("doc")).alias("values"),
    )


def explode_values(df: DataFrame) -> DataFrame:
    """One row per dataValues key: ``code``, ``json_type`` and rendered ``value``."""
    exploded = df.select(*[c for c in df.columns if c != "values"], F.explode("values").alias("code", "_v"))
    json_type, value = render_variant(F.col("_v"))
    return exploded.withColumn("json_type", json_type).withColumn("value", value).drop("_v")


def render_values(submissions: DataFrame) -> DataFrame:
    """Every data value of well-formed bodies whose dataValues is an object, rendered as text."""
    parsed = parse_submissions(submissions).filter(F.col("well_formed"))
    with_values = parsed.select("submission_id", data_values(F.col("doc")).alias("values")).filter(F.col("values").isNotNull())
    return explode_values(with_values).select("submission_id", "code", "json_type", "value")


def recode_values(values: DataFrame, mappings: DataFrame, source: str = "default", instance: str = "default", key: str = "code") -> tuple[DataFrame, DataFrame]:
    """(mapped, unmapped) data value rows; keys equal to a scope's code (or the column ``key``) recode, highest id wins."""
    lookup = report_code_lookup(mappings, source, instance, key).withColumnRenamed("code", "_code")
    joined = values.join(bounded_broadcast(lookup), values["code"] == F.col("_code"), "left").drop("_code")
    mapped = joined.filter(F.col("mapping_id").isNotNull())
    unmapped = joined.filter(F.col("mapping_id").isNull()).drop("mapping_id", "data_element", "category_option_combo").withColumn(
        "reason", F.lit("no mapping for key")
    )
    return mapped, unmapped


INTAKE_COLUMNS = ["submission_id", "code", "org_unit", "period", "data_set", "data_element", "category_option_combo", "value"]


def accepted_values(submissions: DataFrame, mappings: DataFrame, source: str = "default", instance: str = "default", key: str = "code") -> tuple[DataFrame, DataFrame]:
    """(accepted data values, unmapped keys) of valid submissions recoded in a scope."""
    return accepted_values_of(valid_submissions(submissions), mappings, source, instance, key)


def accepted_values_of(valid: DataFrame, mappings: DataFrame, source: str = "default", instance: str = "default", key: str = "code") -> tuple[DataFrame, DataFrame]:
    """:func:`accepted_values` of submissions that are parsed already (rows of :func:`valid_submissions`)."""
    mapped, unmapped = recode_values(explode_values(valid), mappings, source, instance, key)
    return mapped.select(*INTAKE_COLUMNS), unmapped


def submissions_to_values(submissions: DataFrame, mappings: DataFrame, source: str, instance: str, key: str = "code") -> tuple[DataFrame, DataFrame]:
    """Recode every well-formed body's data values in a scope, valid or not; returns (rows, rejects)."""
    parsed = parse_submissions(submissions).filter(F.col("well_formed"))
    with_values = parsed.select("submission_id", data_values(F.col("doc")).alias("values")).filter(F.col("values").isNotNull())
    mapped, unmapped = recode_values(explode_values(with_values), mappings, source, instance, key)
    return mapped.select("submission_id", "code", "data_element", "category_option_combo", "value"), unmapped.select("submission_id", "code", "value", "reason")


def map_codes(submissions: DataFrame, mappings: DataFrame, source: str = "default", instance: str = "default", key: str = "code") -> DataFrame:
    """Each distinct dataValues key with its default-scope mapping, hits and misses."""
    parsed = parse_submissions(submissions).filter(F.col("well_formed"))
    keys = parsed.select(F.explode(F.map_keys(data_values(F.col("doc")))).alias("code")).distinct()
    lookup = report_code_lookup(mappings, source, instance, key).withColumnRenamed("code", "_code")
    joined = keys.join(bounded_broadcast(lookup), keys["code"] == F.col("_code"), "left")
    return joined.select("code", F.col("mapping_id").isNotNull().alias("matched"), "mapping_id", "data_element", "category_option_combo")


def build_value_sets(submissions: DataFrame, mappings: DataFrame, complete_date: str) -> DataFrame:
    """One data value set per valid submission, values sorted, empty when nothing maps."""
    return value_sets_of(valid_submissions(submissions), mappings, complete_date)


def value_sets_of(valid: DataFrame, mappings: DataFrame, complete_date: str) -> DataFrame:
    """:func:`build_value_sets` of submissions that are parsed already (rows of :func:`valid_submissions`).

    One pass: every key (``explode_outer`` keeps reports without keys) is
    looked up, and a single aggregation by submission nests the mapped values
    next to the report header.
    """
    keys = valid.select("submission_id", "data_set", "period", "org_unit", F.explode_outer("values").alias("code", "_v"))
    _, value = render_variant(F.col("_v"))
    keys = keys.withColumn("value", value).drop("_v")
    lookup = report_code_lookup(mappings).withColumnRenamed("code", "_code")
    joined = keys.join(bounded_broadcast(lookup), keys["code"] == F.col("_code"), "left")
    entry = F.struct(F.col("data_element").alias("dataElement"), F.col("category_option_combo").alias("categoryOptionCombo"), F.col("value"))
    nested = joined.groupBy("submission_id", "data_set", "period", "org_unit").agg(
        F.sort_array(F.collect_list(F.when(F.col("mapping_id").isNotNull(), entry))).alias("data_values")
    )
    return nested.select(
        "submission_id",
        "data_set",
        "period",
        "org_unit",
        F.to_date(F.lit(complete_date)).alias("complete_date"),
        F.size("data_values").cast("int").alias("value_count"),
        "data_values",
    )


def value_set_payload() -> Column:
    """A value set (a row of :func:`build_value_sets`) as the JSON text that the destination takes."""
    return F.to_json(
        F.struct(
            F.col("data_set").alias("dataSet"),
            F.date_format("complete_date", "yyyy-MM-dd").alias("completeDate"),
            F.col("period"),
            F.col("org_unit").alias("orgUnit"),
            F.col("data_values").alias("dataValues"),
        )
    )


def unmapped_codes(submissions: DataFrame, mappings: DataFrame, source: str = "default", instance: str = "default", key: str = "code") -> DataFrame:
    """Keys of valid reports that no mapping in the scope recodes, with submissions and sources."""
    values = valid_submissions(submissions).select("submission_id", "source_app", F.explode(F.map_keys("values")).alias("code"))
    lookup = report_code_lookup(mappings, source, instance, key).select(F.col("code"))
    misses = values.join(bounded_broadcast(lookup), "code", "left_anti")
    return misses.groupBy("code").agg(
        F.countDistinct("submission_id").alias("submissions"), F.sort_array(F.collect_set("source_app")).alias("sources")
    )


def period_days(submissions: DataFrame) -> DataFrame:
    """Every distinct valid period code of well-formed bodies with each calendar day it covers."""
    parsed = parse_submissions(submissions).filter(F.col("well_formed"))
    periods = materialize(parsed.select("doc"), period=string_field(F.col("doc"), "period")).select("period")
    periods = periods.filter(F.regexp_like("period", F.lit(PERIOD_PATTERN))).distinct()
    return period_days_of(periods)


def batch_values(values: DataFrame, size: int = 50, group: str = "submission_id", order: str = "code") -> DataFrame:
    """Number consecutive batches of at most ``size`` rows within each group, ordered by ``order``.

    The window is partitioned by the group (one report), so no batch
    numbering ever funnels more than one report's values through a task.
    """
    return batch_numbers(values, group, [F.col(order)], size)
