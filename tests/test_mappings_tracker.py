"""Mapping files, mapping store and project sync: plain SQL, round trips and worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from reportkit.operators import mapping_store as MS
from reportkit.sources import mapping_files as MF


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # Made-up mapping rows with commas, quotes, line breaks and padding, for the test.
    rows = [("a, b", "de", 'say "hi"', "line1\nline2", "", " X ", "", "", "", "default", "default", "", "OU1")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in MF.FILE_COLUMNS))
    MF.write_mapping_csv(df, f"{scratch}/m")
    back = MF.read_mapping_csv(spark, f"{scratch}/m").collect()[0]
    assert back.code == "a, b" and back.name == 'say "hi"' and back.description == "line1\nline2"
    assert back.dataelement == " X " and back.category_option_combo is None and back.dest_orgunit == "OU1"


def test_headers_match_loosely(spark, scratch):
    path = f"{scratch}/loose"
    spark.createDataFrame([("v1", "ou", "x")], "` CODE ` string, `What` string, ` destination_orgunit` string").write.options(**MF.CSV_OPTIONS).csv(path)
    row = MF.read_mapping_csv(spark, path).collect()[0]
    assert (row.code, row.what, row.dest_orgunit, row.name, row.category_option_combo) == ("v1", "ou", "x", "", None)


def test_insert_new_is_idempotent(spark):
    key = "code string, source_name string, instance_name string, what string"
    existing = spark.createDataFrame([("a", "s", "i", "de")], key)
    incoming = spark.createDataFrame([("a", "s", "i", "de", 1), ("b", "s", "i", "de", 2), ("b", "s", "i", "de", 3), ("b", "s", "i", "ou", 4)], key + ", n int")
    incoming = incoming.withColumn("_ordinal", incoming["n"])
    inserted, skipped = MS.insert_new(existing, incoming)
    got = sorted((r.code, r.what, r.n) for r in inserted.collect())
    assert got == [("b", "de", 2), ("b", "ou", 4)] and skipped.count() == 2
    again, _ = MS.insert_new(existing.unionByName(inserted.select(*existing.columns)), incoming)
    assert again.count() == 0


def _rules(spark, rows):
    schema = (
        "scope string, stage string, stage_name string, field string, field_name string, value_type string, mandatory boolean, "
        "option_set string, options array<struct<id:string,code:string,name:string>>, path string, default_value string, "
        "canonical array<string>, aliases map<string,string>"
    )
    return spark.createDataFrame(rows, schema)


PROJECT_SCHEMA = (
    "id bigint, name string, classification string, budget_code string, start_date string, end_date string, project_status string, "
    "program struct<code:string,name:string>, project_organization struct<code:string,name:string,parent:struct<code:string,name:string>>, "
    "current_project_detail struct<outputs:array<struct<name:string,description:string>>, investment_stats:string, "
    "activities:array<struct<name:string,start_date:string,end_date:string>>, locations:array<struct<location:struct<name:string>>>, "
    "outcomes:array<struct<name:string,indicators:array<struct<name:string,baseline:string,assumptions:string,risk_factors:string,verification_means:string,targets:map<string,string>>>>>>, "
    "fetched_at timestamp"
)


def _project(pid, status, outputs, stats, when=dt.datetime(2024, 1, 1)):
    detail = ([(o, "d") for o in outputs] if outputs is not None else None, stats, [], [], [])
    return (pid, "P", None, "BC", "2024-01-01", "", status, ("01", "p"), ("AG", "a", ("DIST1", "d")), detail, when)


def test_extract_responses_with_and_without_wrapper(spark, scratch):
    import json
    import os

    from reportkit.sources.extracts import read_budget_extracts

    # Two made-up landed responses: a bare list and one wrapped in data.rows, with an unknown field.
    os.makedirs(f"{scratch}/landed")
    with open(f"{scratch}/landed/fy2024.json", "w") as f:
        json.dump([{"Fiscal_Year": "2024-2025", "Vote_Code": "V1", "Q1Release": 10.5, "Unknown": 1}, {"Fiscal_Year": None, "Vote_Code": "V2"}], f)
    with open(f"{scratch}/landed/fy2025.json", "w") as f:
        json.dump({"data": {"rows": [{"Fiscal_Year": "2025-2026", "Vote_Code": "V3", "ApprovedBudget": 7}]}}, f)
    rows = sorted((r.Vote_Code, r.Fiscal_Year, r.Q1Release, r.ApprovedBudget) for r in read_budget_extracts(spark, f"{scratch}/landed").collect())
    assert rows == [("V1", "2024-2025", 10.5, None), ("V2", None, None, None), ("V3", "2025-2026", None, 7.0)]


def test_landed_projects_keep_the_model_only(spark, scratch):
    import json
    import os

    from reportkit.sources.projects import read_projects

    os.makedirs(f"{scratch}/projects")
    # A made-up landed fetch: one project with a field outside the model and nested details.
    doc = [{"id": 7, "name": "Road", "unknown": 1, "project_organization": {"code": "A", "parent": {"code": "DIST1"}},
            "current_project_detail": {"outputs": [{"name": "a"}], "investment_stats": "{\"cost\": 1}", "extra": [1]}}]
    with open(f"{scratch}/projects/fetch.json", "w") as f:
        json.dump(doc, f)
    row = read_projects(spark, f"{scratch}/projects", "2024-01-01T00:00:00Z").first()
    assert row.id == 7 and row.project_organization.parent.code == "DIST1" and "unknown" not in row.asDict()
    assert row.current_project_detail.outputs[0].name == "a" and row.fetched_at is not None


def test_day_ranges(spark):
    import datetime as dt

    from reportkit.functions.periods import expand_days, last_days

    df = spark.createDataFrame([(1, "2024-02-27", "2024-03-01"), (2, "2024-03-02", "2024-03-01"), (3, "x", "2024-03-01"), (4, "2024-01-01", "2024-01-01")], "k int, a string, b string")
    got = sorted((r.k, r.day) for r in expand_days(df, "a", "b").collect())
    assert got == [(1, dt.date(2024, 2, 27)), (1, dt.date(2024, 2, 28)), (1, dt.date(2024, 2, 29)), (1, dt.date(2024, 3, 1)), (4, dt.date(2024, 1, 1))]
    last = sorted(r.day for r in last_days(df.filter("k = 1"), 3, "b").collect())
    assert last == [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
