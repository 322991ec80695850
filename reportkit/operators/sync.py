"""Budget and indicator sync: recode wide extract rows and unpivot them into data values.

Rows are checked against the vote and item mappings on the wide side (one
join per dimension, broadcast when small), then unpivoted. Rows that cannot
be recoded are returned as rejects with a reason, never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportkit.functions.text import norm_code
from reportkit.operators.budget import explode_indicators, explode_outturns, with_fiscal_years
from reportkit.operators.joins import bounded_broadcast
from reportkit.operators.mapping import attach_combos, element_lookup, normalized_element_lookup, org_unit_lookup

FACT_COLUMNS = ["org_unit", "data_element", "period", "measure", "attribute_option_combo", "value"]
INDICATOR_FACT_COLUMNS = [
    "org_unit",
    "data_element",
    "period",
    "category_option_combo",
    "attribute_option_combo",
    "category_combo",
    "category_option",
    "value",
    "comment",
]


def _with_org_units(df: DataFrame, mappings: DataFrame, instance: str) -> DataFrame:
    ou = org_unit_lookup(mappings, instance).select(F.col("code").alias("_vote"), F.col("mapping_id").alias("_ou_id"), "org_unit")
    return df.join(bounded_broadcast(ou), df["Vote_Code"] == F.col("_vote"), "left").drop("_vote")


def sync_outturns(
    outturns: DataFrame, mappings: DataFrame, combos: DataFrame, instance: str = "planning-hub", separator: str = "", zeros: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Recode and unpivot outturn rows into (facts, rejects); see :func:`recode_outturns`."""
    cells, rejects = recode_outturns(outturns, mappings, combos, instance, separator, zeros)
    return cells.select(*FACT_COLUMNS), rejects


def recode_outturns(
    outturns: DataFrame, mappings: DataFrame, combos: DataFrame, instance: str = "planning-hub", separator: str = "", zeros: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(facts with their unrounded ``amount``, rejects) of outturn rows.

    A row needs its vote code mapped to an org unit and its item code mapped to
    a data element in ``instance`` (exact codes, lowest id wins), and a
    fiscal year. Facts carry the measure's attribute option combo. Local
    governments' extracts have a ``separator`` in their quarter columns, and
    their ``zeros`` are facts too.
    """
    df = with_fiscal_years(outturns)
    df = _with_org_units(df, mappings, instance)
    de = element_lookup(mappings, instance).select(F.col("code").alias("_item"), F.col("mapping_id").alias("_de_id"), "data_element")
    df = df.join(bounded_broadcast(de), df["Item_Code"] == F.col("_item"), "left").drop("_item")
    reason = (
        F.when(F.col("_ou_id").isNull(), F.lit("unmapped_vote"))
        .when(F.col("_de_id").isNull(), F.lit("unmapped_item"))
        .when(F.col("fy_start").isNull(), F.lit("bad_fiscal_year"))
    )
    df = df.withColumn("reject_reason", reason)
    rejects = df.filter(F.col("reject_reason").isNotNull()).select(*outturns.columns, "reject_reason")
    cells = explode_outturns(df.filter(F.col("reject_reason").isNull()), ["org_unit", "data_element"], separator, zeros)
    aoc = attach_combos(combos).filter(F.col("family") == "outturn").select("measure", F.col("uid").alias("attribute_option_combo"))
    # At most one row per outturn measure (combo keys are unique): safe to broadcast.
    return cells.join(F.broadcast(aoc), "measure", "left"), rejects


def budget_totals(outturns: DataFrame, local_outturns: DataFrame, mappings: DataFrame, combos: DataFrame, instance: str = "planning-hub") -> tuple[DataFrame, DataFrame]:
    """(totals, rejects) of central and local budget amounts that share unit, element, period and measure.

    The destination keeps one value for each of these, so facts sent one by one would overwrite each other.
    Rows that are equal in every column are copies and count once. Amounts are summed exactly, in
    cents; zeros count as cells, nulls don't.
    """
    central, local = (
        recode_outturns(rows.distinct(), mappings, combos, instance, separator, zeros=True) for rows, separator in ((outturns, ""), (local_outturns, "_"))
    )
    columns = ["org_unit", "data_element", "period", "measure", "attribute_option_combo"]
    cells = central[0].unionByName(local[0]).select(*columns, F.col("amount").cast("decimal(20,2)").alias("amount"))
    totals = cells.groupBy(*columns).agg(F.sum("amount").cast("decimal(38,2)").alias("total"), F.count("*").alias("cells"))
    return totals, central[1].unionByName(local[1], allowMissingColumns=True)


def sync_indicators(indicators: DataFrame, mappings: DataFrame, combos: DataFrame, instance: str = "planning-hub", source: str = "indicator-feed") -> tuple[DataFrame, DataFrame]:
    """Recode and unpivot indicator rows into (facts, rejects).

    Indicator codes match ``de`` mappings of ``source`` after trimming and
    lower-casing; colliding mapping codes fail the load
    (:class:`~reportkit.operators.mapping.DuplicateMappingError`).
    """
    lookup = normalized_element_lookup(mappings, source).select(F.col("key").alias("_key"), F.col("mapping_id").alias("_de_id"), "data_element")
    df = with_fiscal_years(indicators)
    df = _with_org_units(df, mappings, instance)
    df = df.withColumn("_code_key", norm_code("PIAP_Output_Indicator_Code"))
    df = df.join(bounded_broadcast(lookup), F.col("_code_key") == F.col("_key"), "left").drop("_key", "_code_key")
    reason = (
        F.when(F.col("_ou_id").isNull(), F.lit("unmapped_vote"))
        .when(F.col("_de_id").isNull(), F.lit("unmapped_code"))
        .when(F.col("fy_start").isNull(), F.lit("bad_fiscal_year"))
    )
    df = df.withColumn("reject_reason", reason)
    rejects = df.filter(F.col("reject_reason").isNotNull()).select(*indicators.columns, "reject_reason")
    rows = explode_indicators(df.filter(F.col("reject_reason").isNull()), ["org_unit", "data_element"])
    combo = (
        attach_combos(combos)
        .filter(F.col("measure").isin("indicator_actual", "indicator_target_y1"))
        .select(
            F.when(F.col("measure") == "indicator_actual", F.lit("actual")).otherwise(F.lit("target_y1")).alias("measure"),
            F.col("uid").alias("category_option_combo"),
            F.col("uid").alias("attribute_option_combo"),
            F.col("combo").alias("category_combo"),
            F.col("option").alias("category_option"),
        )
    )
    # At most two rows (actual and first-year target): safe to broadcast.
    facts = rows.join(F.broadcast(combo), "measure", "left").select(*INDICATOR_FACT_COLUMNS)
    return facts, rejects


def to_value_requests(facts: DataFrame) -> DataFrame:
    """One single-value request parameter set per fact.

    de, pe, ou, co, cc and cp are always present ('' allowed). value is sent
    only when non-empty; a non-empty comment is wrapped as a JSON object with
    ``explanation`` and an empty ``attachment``.
    """

    cols = set(facts.columns)

    def field(c: str):
        return F.col(c) if c in cols else F.lit(None).cast("string")

    def present(c: str):
        return F.coalesce(field(c), F.lit(""))

    comment = F.when(
        F.coalesce(field("comment"), F.lit("")) != "",
        F.to_json(F.struct(field("comment").alias("explanation"), F.lit("").alias("attachment"))),
    )
    return facts.select(
        present("data_element").alias("de"),
        present("period").alias("pe"),
        present("org_unit").alias("ou"),
        present("category_option_combo").alias("co"),
        present("category_combo").alias("cc"),
        present("category_option").alias("cp"),
        F.when(F.coalesce(field("value"), F.lit("")) != "", field("value")).alias("value"),
        comment.alias("comment"),
    )
