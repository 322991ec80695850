"""Period codes: fiscal-year quarters, the intake pattern, and days covered.

The hub reports on July-start fiscal years. Quarter n of fiscal year
``<start>-<end>`` falls in these calendar quarters:
Q1 -> <start>Q3, Q2 -> <start>Q4, Q3 -> <end>Q1, Q4 -> <end>Q2, and the
annual figure goes on period ``<start>July``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportkit.functions.text import strip_ws

# Period code shapes accepted at intake: yyyy, yyyyMM, yyyyMMdd, yyyyQ1-4,
# yyyyS1-2, yyyyW1-53 and yyyyBiW1-29 (weeks below 10 may be zero-padded).
PERIOD_PATTERN = (
    r"^[0-9]{4}("
    r"|[0-9]{2}"
    r"|[0-9]{4}"
    r"|Q[1-4]"
    r"|S[1-2]"
    r"|W(0?[1-9]|[1-4][0-9]|5[0-3])"
    r"|BiW(0?[1-9]|1[0-9]|2[0-9])"
    r")\z"
)

QUARTERS = ("Q1", "Q2", "Q3", "Q4")


def fiscal_years(col: Column | str) -> tuple[Column, Column]:
    """Start and end year of a fiscal-year label.

    The label splits on '-' or '/'; each part is trimmed of white space and a
    single year is both ends. NULL or blank labels give NULL start and end.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(strip_ws(c), r"[-/]")
    start = strip_ws(F.get(parts, 0))
    end = F.when(F.size(parts) > 1, strip_ws(F.get(parts, 1))).otherwise(start)
    valid = start != F.lit("")
    return F.when(valid, start), F.when(valid, end)


def fiscal_period(start: Column, end: Column, label: Column | str) -> Column:
    """Calendar period of a quarter label (Q1-Q4) or 'annual' in a fiscal year."""
    lab = F.lit(label) if isinstance(label, str) else label
    return (
        F.when(lab == "Q1", F.concat(start, F.lit("Q3")))
        .when(lab == "Q2", F.concat(start, F.lit("Q4")))
        .when(lab == "Q3", F.concat(end, F.lit("Q1")))
        .when(lab == "Q4", F.concat(end, F.lit("Q2")))
        .when(lab == "annual", F.concat(start, F.lit("July")))
        .otherwise(F.concat(start, lab))
    )


def is_valid_period(col: Column | str) -> Column:
    """Whether a string is a period code of the intake contract (no calendar check)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_like(c, F.lit(PERIOD_PATTERN))


def _iso_week1_monday(year: Column) -> Column:
    """Monday of ISO week 1 of ``year``: the Monday on or before 4 January."""
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    iso_weekday = (F.dayofweek(jan4) + 5) % 7 + 1
    return F.date_sub(jan4, iso_weekday - 1)


def period_bounds(col: Column | str) -> tuple[Column, Column]:
    """First and last day covered by a valid period code; NULLs if it names no real date.

    ISO weeks run Monday to Sunday; week 1 is the week holding 4 January.
    A bi-week n covers ISO weeks 2n-1 and 2n, both of which must exist.
    The end is expressed over the start, so callers that want compact code
    should materialize the start first (see :func:`period_days_of`).
    """
    p = F.col(col) if isinstance(col, str) else col
    year = F.substring(p, 1, 4).try_cast("int")
    rest = F.substring(p, 5, 100)
    jan1 = F.make_date(year, F.lit(1), F.lit(1))
    week1 = _iso_week1_monday(year)
    weeks_in_year = F.datediff(_iso_week1_monday(year + 1), week1) / 7
    n1 = F.substring(rest, 2, 10).try_cast("int")
    n3 = F.substring(rest, 4, 10).try_cast("int")
    month_first = F.try_to_date(F.concat(p, F.lit("01")), "yyyyMMdd")
    start = (
        F.when(rest == "", jan1)
        .when(F.regexp_like(rest, F.lit("^[0-9]{2}$")), month_first)
        .when(F.regexp_like(rest, F.lit("^[0-9]{4}$")), F.try_to_date(p, "yyyyMMdd"))
        .when(rest.startswith("Q"), F.add_months(jan1, (n1 - 1) * 3))
        .when(rest.startswith("S"), F.add_months(jan1, (n1 - 1) * 6))
        .when(rest.startswith("W"), F.when(n1 <= weeks_in_year, F.date_add(week1, (n1 - 1) * 7)))
        .when(rest.startswith("BiW"), F.when(n3 * 2 <= weeks_in_year, F.date_add(week1, (n3 * 2 - 2) * 7)))
    )
    months = F.when(rest == "", 12).when(F.regexp_like(rest, F.lit("^[0-9]{2}$")), 1).when(rest.startswith("Q"), 3).when(rest.startswith("S"), 6)
    days = F.when(rest.startswith("W"), 6).when(rest.startswith("BiW"), 13).otherwise(0)
    return start, (months, days)


def period_days_of(periods: DataFrame, col: str = "period") -> DataFrame:
    """Each distinct period code of ``periods`` with every calendar day it covers."""
    start, (months, days) = period_bounds(col)
    bounded = periods.select(col, start.alias("start"), months.alias("months"), days.alias("days"))
    bounded = bounded.filter(F.col("start").isNotNull())
    end = F.when(F.col("months").isNotNull(), F.date_sub(F.add_months("start", F.col("months")), 1)).otherwise(F.date_add("start", F.col("days")))
    return bounded.select(col, F.explode(F.sequence("start", end)).alias("day"))


def expand_days(df: DataFrame, start_col: str, end_col: str, name: str = "day") -> DataFrame:
    """One row per calendar day of the inclusive range [start, end] of each row.

    Text bounds are read strictly as yyyy-MM-dd; an unparsable bound or a
    start after the end gives no rows (``sequence`` would count down).
    """
    start = F.try_to_date(F.col(start_col).cast("string"), "yyyy-MM-dd")
    end = F.try_to_date(F.col(end_col).cast("string"), "yyyy-MM-dd")
    ok = start.isNotNull() & end.isNotNull() & (start <= end)
    return df.withColumn(name, F.explode(F.when(ok, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))))


def last_days(df: DataFrame, n: int, end_col: str, name: str = "day") -> DataFrame:
    """One row per day of the ``n`` days ending on (and including) each row's ``end_col`` date."""
    if n < 1:
        return df.withColumn(name, F.lit(None).cast("date")).limit(0)
    end = F.try_to_date(F.col(end_col).cast("string"), "yyyy-MM-dd")
    days = F.when(end.isNotNull(), F.sequence(F.date_sub(end, n - 1), end)).otherwise(F.array().cast("array<date>"))
    return df.withColumn(name, F.explode(days))
