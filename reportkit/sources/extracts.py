"""Landed budget extract responses.

Upstream responses land as JSON files, one per fiscal year (outturns) or
per query (indicator projections): either a bare
list of row objects or the list wrapped as ``{"data": {"rows": [...]}}``.
Both forms are read with one explicit schema; fields the model lacks are
dropped and JSON nulls stay NULL. Each file is one task (multi-line JSON is
not splittable), which matches how extracts are landed: one file per year.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_FIELDS = [
    "Fiscal_Year",
    "Vote_Code",
    "Vote_Name",
    "Programme_Code",
    "Programme_Name",
    "Department_Code",
    "Department_Name",
    "Project_Code",
    "Budget_Output_Code",
    "Budget_Output_Description",
    "Item_Code",
    "Item_Description",
]
AMOUNT_FIELDS = [
    "ApprovedBudget",
    "RevisedBudget",
    "Q1Release",
    "Q1Expenditure",
    "Q2Release",
    "Q2Expenditure",
    "Q3Release",
    "Q3Expenditure",
    "Q4Release",
    "Q4Expenditure",
]

OUTTURN_ROW = T.StructType([T.StructField(f, T.StringType()) for f in TEXT_FIELDS] + [T.StructField(f, T.DoubleType()) for f in AMOUNT_FIELDS])

# Indicator projection rows: every field is text.
INDICATOR_FIELDS = [
    "Fiscal_Year",
    "Vote_Code",
    "Vote_Name",
    "Programme_Code",
    "Programme_Name",
    "Department_Code",
    "Department_Name",
    "Budget_Output_Code",
    "Budget_Output_Description",
    "Target_Y1",
    "PIAP_Output_Code",
    "PIAP_Output_Description",
    "PIAP_Output_Indicator_Code",
    "PIAP_Output_Indicator_Name",
    "Q1_Actual_Target",
    "Q1_Reason_For_Variation",
    "Q2_Actual_Target",
    "Q2_Reason_For_Variation",
    "Q2_Cum_Performance",
    "Q3_Actual_Target",
    "Q3_Reason_For_Variation",
    "Q3_Cum_Performance",
    "Q4_Actual_Target",
    "Q4_Reason_For_Variation",
    "Q4_Cum_Performance",
]
INDICATOR_ROW = T.StructType([T.StructField(f, T.StringType()) for f in INDICATOR_FIELDS])

# Programme outcome projection rows: every field is text.
OUTCOME_FIELDS = [
    "Fiscal_Year",
    "Programme_Code",
    "Programme_Name",
    "Programme_Objective_Code",
    "Programme_Objective_Name",
    "Programme_Outcome_Code",
    "Programme_Outcome_Description",
    "Programme_Outcome_Indicator_Code",
    "Programme_Outcome_Indicator_Description",
    "Target_Y1",
    "Q2_Actual",
    "Q2_Reason_For_Variation",
    "Q4_Actual",
    "Q4_Reason_For_Variation",
]


def _listing(name: str) -> T.StructType:
    """Rows of a plain listing of codes."""
    fields = {f"{name}_ID": T.DoubleType(), f"{name}_Code": T.StringType(), f"{name}_Name": T.StringType(), "Created_Date": T.TimestampType()}
    return T.StructType([T.StructField(field, kind) for field, kind in fields.items()])


#: Rows of each kind of extract. Local governments name their quarter columns with an underscore.
EXTRACTS = {
    "central_outturns": OUTTURN_ROW,
    "local_outturns": T.StructType([T.StructField(re.sub("^(Q[1-4])", r"\1_", f.name), f.dataType) for f in OUTTURN_ROW]),
    "output_indicators": INDICATOR_ROW,
    "outcome_indicators": T.StructType([T.StructField(f, T.StringType()) for f in OUTCOME_FIELDS]),
    "votes": _listing("Vote"),
    "budget_outputs": _listing("Budget_Output"),
}


def read_extracts(spark: SparkSession, path: str, kind: str, fiscal_year: str | None = None, vote: str | None = None) -> DataFrame:
    """Rows of the landed responses under ``path`` of one kind in :data:`EXTRACTS`, with or without the data wrapper.

    ``fiscal_year`` and ``vote`` keep the rows of one year or vote, as they are spelt in the extract.
    """
    rows = read_extract_responses(spark, path, EXTRACTS[kind])
    for name, value in (("Fiscal_Year", fiscal_year), ("Vote_Code", vote)):
        if value is not None:
            rows = rows.filter(F.col(name) == value)
    return rows


def read_extract_responses(spark: SparkSession, path: str, row_schema: T.StructType) -> DataFrame:
    """Rows of every landed response under ``path``, bare lists or ``{"data": {"rows": [...]}}``."""
    response = T.StructType([*row_schema.fields, T.StructField("data", T.StructType([T.StructField("rows", T.ArrayType(row_schema))]))])
    raw = spark.read.schema(response).option("multiLine", "true").json(path)
    bare = raw.filter(F.col("data").isNull()).select(*[f.name for f in row_schema.fields])
    wrapped = raw.filter(F.col("data").isNotNull()).select(F.inline("data.rows"))
    return bare.unionByName(wrapped)


def read_budget_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Outturn rows of every landed response under ``path``, with or without the data wrapper."""
    return read_extract_responses(spark, path, OUTTURN_ROW)
