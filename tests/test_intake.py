"""Report intake against plain SQL, hand-worked cases and a brute-force calendar."""

from __future__ import annotations

import datetime as dt

import pytest

from reportkit.operators import intake as I
from reportkit.sources import submissions as S


def _subs(spark, bodies):
    rows = [(i, dt.datetime(2024, 1, 1), "app", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "submission_id bigint, received_at timestamp, source_app string, body string")


def test_well_formed_bodies(spark):
    bodies = ['{"a":1}', '{"a":1} x', '{"a":1,"a":2}', "[1]", "", '{"a":1}]', '{"a":1},{"b":2}', "null", ' {"a":{}} ']
    got = [r.well_formed for r in S.read_submissions(_subs(spark, bodies)).orderBy("submission_id").collect()]
    assert got == [True, False, False, False, False, False, False, False, True]


def test_validation_errors(spark):
    bodies = [
        '{"orgUnit":"Abcdefghij1","period":"2024W53","dataSet":"Abcdefghij1","dataValues":{}}',
        '{"orgUnit":"1bcdefghij1","period":"2024W54","dataSet":5,"dataValues":[],"orgUnitName":3}',
        '{"period":"202413","dataValues":{"x":1},"orgUnit":null}',
        "not json",
    ]
    got = {r.submission_id: r.errors for r in I.validate_submissions(_subs(spark, bodies)).collect()}
    assert got[0] == []
    assert got[1] == ["pattern:orgUnit", "pattern:period", "type:dataSet", "type:dataValues", "type:orgUnitName"]
    assert got[2] == ["missing:dataSet", "type:orgUnit"]
    assert got[3] == ["malformed"]


def test_value_rendering(spark):
    body = '{"dataValues":{"a":12.0,"b":true,"c":null,"d":{},"e":[1],"f":1000000,"g":1e6,"h":2.50,"i":" 7 ","j":-0.5}}'
    got = {r.code: r.value for r in I.render_values(_subs(spark, [body])).collect()}
    assert got == {"a": "12", "b": "true", "c": "", "d": "", "e": "", "f": "1000000", "g": "1000000", "h": "2.5", "i": " 7 ", "j": "-0.5"}


def _iso_days(period: str) -> list[dt.date] | None:
    """Brute-force calendar of a period code, via Python's date arithmetic."""
    y = int(period[:4])
    rest = period[4:]
    try:
        if rest == "":
            a, b = dt.date(y, 1, 1), dt.date(y, 12, 31)
        elif rest.isdigit() and len(rest) == 2:
            a = dt.date(y, int(rest), 1)
            b = (dt.date(y + (a.month == 12), a.month % 12 + 1, 1)) - dt.timedelta(days=1)
        elif rest.isdigit():
            a = b = dt.date(y, int(rest[:2]), int(rest[2:]))
        elif rest[0] in "QS":
            span = 3 if rest[0] == "Q" else 6
            n = int(rest[1:])
            a = dt.date(y, (n - 1) * span + 1, 1)
            end_month = n * span
            b = dt.date(y + (end_month == 12), end_month % 12 + 1, 1) - dt.timedelta(days=1)
        elif rest.startswith("BiW"):
            n = int(rest[3:])
            a = dt.date.fromisocalendar(y, 2 * n - 1, 1)
            b = dt.date.fromisocalendar(y, 2 * n, 7)
        else:
            n = int(rest[1:])
            a = dt.date.fromisocalendar(y, n, 1)
            b = a + dt.timedelta(days=6)
    except ValueError:
        return None
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def test_period_days_against_calendar(spark):
    periods = ["2024", "202402", "202413", "20240229", "20230229", "2024Q1", "2024S2", "2020W53", "2021W53", "2024W01", "2026BiW27", "2020BiW27", "2015BiW26", "2024BiW01"]
    df = spark.createDataFrame([(p,) for p in periods], "period string")
    from reportkit.functions.periods import period_days_of

    got = {}
    for r in period_days_of(df).collect():
        got.setdefault(r.period, []).append(r.day)
    for p in periods:
        want = _iso_days(p)
        assert sorted(got.get(p, [])) == (want or []), p


def test_a_task_has_a_bounded_number_of_reports(spark, monkeypatch):
    monkeypatch.setattr(S, "REPORTS_PER_TASK", 10)
    reports = spark.range(400).selectExpr("id % 390 AS submission_id", "'{}' AS body")
    distinct = S.distinct_submissions(reports)
    assert distinct.count() == 390 and distinct.rdd.getNumPartitions() == 40
