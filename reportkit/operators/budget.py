"""Unpivot of wide budget and indicator extracts into period facts.

Extract rows are wide: one column per quarter and measure. Each becomes a
long fact on the calendar period the fiscal quarter falls in. The unpivot is
a projection (``inline`` over an array of structs), so it streams through
whole-stage codegen without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportkit.functions.periods import QUARTERS, fiscal_period, fiscal_years
from reportkit.functions.values import round_amount

OUTTURN_CODES = [
    ("Vote_Code", "vote_code"),
    ("Programme_Code", "programme_code"),
    ("Department_Code", "department_code"),
    ("Project_Code", "project_code"),
    ("Budget_Output_Code", "budget_output_code"),
    ("Item_Code", "item_code"),
]


def with_fiscal_years(df: DataFrame, col: str = "Fiscal_Year") -> DataFrame:
    """Add ``fy_start`` and ``fy_end`` parsed from a fiscal-year label."""
    start, end = fiscal_years(col)
    return df.withColumn("fy_start", start).withColumn("fy_end", end)


def outturn_cells(separator: str = ""):
    """The nine amount cells of an outturn row as (measure, label, amount) structs.

    ``separator`` stands between quarter and measure in the column names.
    """
    cells = []
    for q in QUARTERS:
        cells.append(F.struct(F.lit("release").alias("measure"), F.lit(q).alias("label"), F.col(f"{q}{separator}Release").alias("amount")))
        cells.append(F.struct(F.lit("expenditure").alias("measure"), F.lit(q).alias("label"), F.col(f"{q}{separator}Expenditure").alias("amount")))
    cells.append(F.struct(F.lit("approved").alias("measure"), F.lit("annual").alias("label"), F.col("ApprovedBudget").alias("amount")))
    return F.array(*cells)


def explode_outturns(df: DataFrame, keep: list[str], separator: str = "", zeros: bool = False) -> DataFrame:
    """Cells of rows that already carry ``fy_start``/``fy_end``, without NULL cells and, unless asked for, zeros."""
    cells = df.select(*keep, "fy_start", "fy_end", F.inline(outturn_cells(separator)))
    cells = cells.filter(F.col("amount").isNotNull() & (F.lit(zeros) | (F.col("amount") != 0)))
    return cells.withColumn("period", fiscal_period(F.col("fy_start"), F.col("fy_end"), F.col("label"))).withColumn(
        "value", round_amount("amount")
    )


def unpivot_outturns(outturns: DataFrame) -> DataFrame:
    """Release, expenditure and approved-budget cells of each outturn row on calendar periods.

    Every row counts, exact repeats included. Rows with a NULL or blank fiscal
    year give nothing. A NULL or zero cell gives no fact (tested before
    rounding, so 0.4 gives '0'); values round half to even.
    """
    df = with_fiscal_years(outturns).filter(F.col("fy_start").isNotNull())
    for src, dst in OUTTURN_CODES:
        df = df.withColumnRenamed(src, dst)
    cells = explode_outturns(df, [dst for _, dst in OUTTURN_CODES])
    return cells.select(*[dst for _, dst in OUTTURN_CODES], "measure", "period", "value")


QUARTER_COLUMN = re.compile(r"^[Qq]([1-4])[_-]?(.+)$")


def unpivot_quarter_columns(df: DataFrame, fiscal_year: str) -> DataFrame:
    """Unpivot every quarter-named amount column for a given fiscal year, keeping zeros.

    Columns named Q or q, a digit 1-4, an optional '_' or '-', then a measure
    name (any case) give measure = that name lower-cased on the quarter's
    period; ``ApprovedBudget`` gives 'approvedbudget' on the July period. The
    fiscal year is an argument; the table's own year column is ignored.
    NULL cells give no row.
    """
    parts = re.split(r"[-/]", fiscal_year.strip())
    start = parts[0].strip()
    end = parts[1].strip() if len(parts) > 1 else start
    if not start:
        raise ValueError("fiscal year must not be blank")
    period_of = {"Q1": f"{start}Q3", "Q2": f"{start}Q4", "Q3": f"{end}Q1", "Q4": f"{end}Q2"}
    cells = []
    for name in df.columns:
        m = QUARTER_COLUMN.match(name)
        if m:
            cells.append(F.struct(F.lit(m.group(2).lower()).alias("measure"), F.lit(period_of[f"Q{m.group(1)}"]).alias("period"), F.col(f"`{name}`").cast("double").alias("amount")))
        elif name == "ApprovedBudget":
            cells.append(F.struct(F.lit("approvedbudget").alias("measure"), F.lit(f"{start}July").alias("period"), F.col(name).cast("double").alias("amount")))
    keys = [F.col("Vote_Code").alias("vote_code"), F.col("Item_Code").alias("item_code"), F.col("Department_Code").alias("department_code"), F.col("Project_Code").alias("project_code")]
    out = df.select(*keys, F.inline(F.array(*cells))).filter(F.col("amount").isNotNull())
    return out.select("vote_code", "item_code", "department_code", "project_code", "measure", "period", round_amount("amount").alias("value"))


def indicator_cells():
    """Quarterly performance and first-year target of an indicator row, with variance reasons."""
    sources = {"Q1": "Q1_Actual_Target", "Q2": "Q2_Cum_Performance", "Q3": "Q3_Cum_Performance", "Q4": "Q4_Cum_Performance"}
    cells = [
        F.struct(F.lit("actual").alias("measure"), F.lit(q).alias("label"), F.col(src).alias("value"), F.col(f"{q}_Reason_For_Variation").alias("reason"))
        for q, src in sources.items()
    ]
    cells.append(F.struct(F.lit("target_y1").alias("measure"), F.lit("annual").alias("label"), F.col("Target_Y1").alias("value"), F.lit(None).cast("string").alias("reason")))
    return F.array(*cells)


def explode_indicators(df: DataFrame, keep: list[str]) -> DataFrame:
    """Value and comment rows of indicator rows that carry ``fy_start``/``fy_end``.

    Values pass unchanged; NULL or '' gives no row while '0' is kept. A quarter
    with a value and a non-empty reason adds a 'comment' row carrying it.
    """
    cells = df.select(*keep, "fy_start", "fy_end", F.inline(indicator_cells()))
    cells = cells.filter(F.col("value").isNotNull() & (F.col("value") != ""))
    cells = cells.withColumn("period", fiscal_period(F.col("fy_start"), F.col("fy_end"), F.col("label")))
    kinds = F.array(
        F.struct(F.lit("value").alias("kind"), F.col("value").alias("v"), F.lit(None).cast("string").alias("comment")),
        F.struct(F.lit("comment").alias("kind"), F.lit(None).cast("string").alias("v"), F.col("reason").alias("comment")),
    )
    rows = cells.select("*", F.inline(kinds)).filter((F.col("kind") == "value") | (F.coalesce(F.col("comment"), F.lit("")) != ""))
    return rows.drop("value").withColumnRenamed("v", "value")


def unpivot_indicators(indicators: DataFrame) -> DataFrame:
    """Quarterly actuals, the first-year target and variance comments of each indicator row."""
    df = with_fiscal_years(indicators).filter(F.col("fy_start").isNotNull())
    df = df.withColumnRenamed("Vote_Code", "vote_code").withColumnRenamed("PIAP_Output_Indicator_Code", "indicator_code")
    rows = explode_indicators(df, ["vote_code", "indicator_code"])
    return rows.select("vote_code", "indicator_code", "measure", "kind", "period", "value", "comment")


def fiscal_period_table(labels: DataFrame, col: str = "Fiscal_Year") -> DataFrame:
    """Each distinct fiscal-year label with its five periods (Q1-Q4 and annual)."""
    distinct = labels.select(F.col(col).alias("fiscal_year")).distinct()
    df = with_fiscal_years(distinct, "fiscal_year").filter(F.col("fy_start").isNotNull())
    labelled = df.select("fiscal_year", "fy_start", "fy_end", F.explode(F.array(*[F.lit(x) for x in [*QUARTERS, "annual"]])).alias("label"))
    return labelled.select("fiscal_year", "label", fiscal_period(F.col("fy_start"), F.col("fy_end"), F.col("label")).alias("period"))
