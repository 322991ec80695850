"""Budget and indicator sync against plain SQL and hand-worked cases."""

from __future__ import annotations

import pytest
from oracle import assert_same, data_dir

from reportkit.functions.periods import fiscal_period, fiscal_years
from reportkit.operators import budget as B
from reportkit.plans import budget as P

CASES = [
    (P.fiscal_periods, P.FISCAL_PERIODS_SQL),
    (P.map_org_units, P.MAP_ORG_UNITS_SQL),
    (P.map_data_elements, P.MAP_DATA_ELEMENTS_SQL),
    (P.attach_combos, P.ATTACH_COMBOS_SQL),
    (P.unpivot_outturns, P.UNPIVOT_OUTTURNS_SQL),
    (P.unpivot_quarter_columns, P.UNPIVOT_QUARTER_COLUMNS_SQL),
    (P.unpivot_indicators, P.UNPIVOT_INDICATORS_SQL),
    (P.find_duplicate_mappings, P.FIND_DUPLICATE_MAPPINGS_SQL),
    (P.map_codes_normalized, P.MAP_CODES_NORMALIZED_SQL),
    (P.budget_outturn_sync, P.BUDGET_OUTTURN_SYNC_SQL),
    (P.local_outturn_sync, P.LOCAL_OUTTURN_SYNC_SQL),
    (P.indicator_sync, P.INDICATOR_SYNC_SQL),
    (P.value_requests, P.TO_VALUE_REQUESTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, scale, query, sql):
    base = data_dir(scale)
    assert_same(query(spark, base), sql, base, json_cols=("comment",))


def test_fiscal_periods_worked_examples(spark):
    df = spark.createDataFrame([("2025-2026",), ("2025",), ("2025/2026",), (" 2024-2025 ",), ("",), (None,)], "fy string")
    start, end = fiscal_years("fy")
    labels = ["Q1", "Q2", "Q3", "Q4", "annual"]
    out = df.select("fy", *[fiscal_period(start, end, lab).alias(lab) for lab in labels]).collect()
    got = {r["fy"]: [r[lab] for lab in labels] for r in out}
    assert got["2025-2026"] == ["2025Q3", "2025Q4", "2026Q1", "2026Q2", "2025July"]
    assert got["2025"][2] == "2025Q1"
    assert got["2025/2026"][4] == "2025July"
    assert got[" 2024-2025 "] == ["2024Q3", "2024Q4", "2025Q1", "2025Q2", "2024July"]
    assert got[""] == [None] * 5 and got[None] == [None] * 5


OUTTURN_SCHEMA = (
    "Fiscal_Year string, Vote_Code string, Vote_Name string, Programme_Code string, Programme_Name string, "
    "Department_Code string, Department_Name string, Project_Code string, Budget_Output_Code string, "
    "Budget_Output_Description string, Item_Code string, Item_Description string, ApprovedBudget double, "
    "RevisedBudget double, Q1Release double, Q1Expenditure double, Q2Release double, Q2Expenditure double, "
    "Q3Release double, Q3Expenditure double, Q4Release double, Q4Expenditure double"
)


def _outturn_row(**amounts):
    base = {
        "Fiscal_Year": "2024-2025", "Vote_Code": "V1", "Vote_Name": "v", "Programme_Code": "P", "Programme_Name": "p",
        "Department_Code": "D", "Department_Name": "d", "Project_Code": "", "Budget_Output_Code": "B",
        "Budget_Output_Description": "b", "Item_Code": "I1", "Item_Description": "i", "ApprovedBudget": None,
        "RevisedBudget": 99.0, "Q1Release": None, "Q1Expenditure": None, "Q2Release": None, "Q2Expenditure": None,
        "Q3Release": None, "Q3Expenditure": None, "Q4Release": None, "Q4Expenditure": None,
    }
    base.update(amounts)
    return base


def test_outturn_rounding_and_zero_rule(spark):
    rows = [_outturn_row(Q1Release=0.0, Q2Release=0.4, Q3Release=2.5, Q4Release=3.5, Q1Expenditure=-0.4, ApprovedBudget=-2.5)]
    df = spark.createDataFrame(rows, OUTTURN_SCHEMA)
    got = {(r.measure, r.period): r.value for r in B.unpivot_outturns(df).collect()}
    assert got == {
        ("release", "2024Q4"): "0",
        ("release", "2025Q1"): "2",
        ("release", "2025Q2"): "4",
        ("expenditure", "2024Q3"): "0",
        ("approved", "2024July"): "-2",
    }


def test_quarter_columns_keep_zeros(spark):
    df = spark.createDataFrame(
        [("V", "I", "D", "", 0.0, 1.5, None)],
        "Vote_Code string, Item_Code string, Department_Code string, Project_Code string, q1_release double, `Q2-Spend` double, ApprovedBudget double",
    )
    got = sorted((r.measure, r.period, r.value) for r in B.unpivot_quarter_columns(df, "2024/2025").collect())
    assert got == [("release", "2024Q3", "0"), ("spend", "2024Q4", "2")]


def test_indicator_comments(spark):
    row = {
        "Fiscal_Year": "2024-2025", "Vote_Code": "V", "PIAP_Output_Indicator_Code": "X", "Target_Y1": "10",
        "Q1_Actual_Target": "", "Q1_Reason_For_Variation": "late", "Q2_Cum_Performance": "0", "Q2_Reason_For_Variation": "ok",
        "Q3_Cum_Performance": " 30 ", "Q3_Reason_For_Variation": "", "Q4_Cum_Performance": None, "Q4_Reason_For_Variation": "x",
    }
    schema = ", ".join(f"`{k}` string" for k in row)
    got = sorted((r.kind, r.period, r.value or "", r.comment or "") for r in B.unpivot_indicators(spark.createDataFrame([tuple(row.values())], schema)).collect())
    assert got == [("comment", "2024Q4", "", "ok"), ("value", "2024July", "10", ""), ("value", "2024Q4", "0", ""), ("value", "2025Q1", " 30 ", "")]
