"""Values read back from the destination, and values over time, against plain SQL and worked cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from oracle import data_dir
from reportkit.plans import budget


UNIT, SET = "Abcdefghij1", "Dataset0001"
SUBMISSIONS = "submission_id bigint, received_at timestamp, source_app string, body string"
REPLIES = "submission_id bigint, data_set string, period string, org_unit string, read_at timestamp, data_values array<struct<dataElement:string,categoryOptionCombo:string,value:string>>"
MAPPINGS = "id bigint, code string, source_name string, instance_name string, dataelement string, category_option_combo string"


def _day(n):
    return dt.datetime(2024, 3, n)


def _report(number, day, values, period="202402"):
    return (number, _day(day), "app", json.dumps({"orgUnit": UNIT, "period": period, "dataSet": SET, "dataValues": values}))


@pytest.fixture(scope="module")
def mappings(spark):
    """Made-up codes; two of them mean the same element, and one has no combo."""
    codes = [("a", "E1", "C1"), ("a2", "E1", "C1"), ("b", "E2", None), ("c", "E3", "C1"), ("d", "E4", "C1")]
    return spark.createDataFrame([(i, c, "default", "default", e, o) for i, (c, e, o) in enumerate(codes)], MAPPINGS)


def test_budget_rows_left_out_have_a_reason(spark, scratch):
    counts = budget.run_budget_totals(spark, data_dir("odd"), scratch)
    reasons = {r[0] for r in spark.read.parquet(f"{scratch}/rejects").select("reject_reason").distinct().collect()}
    assert counts["totals"] > 0 and reasons <= {"unmapped_vote", "unmapped_item", "bad_fiscal_year"} and reasons
