"""Ledger and routed-request jobs against plain SQL, hand-worked cases and brute force."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from oracle import assert_same, data_dir

from reportkit.functions.uids import STRICT_UID
from reportkit.operators import routing as R
from reportkit.plans import ledger as LP
from reportkit.plans import routing as RP

CASES = [
    (LP.delivery_ledger, LP.DELIVERY_LEDGER_SQL),
    (LP.filter_submission_log, LP.FILTER_SUBMISSION_LOG_SQL),
    (LP.sort_page, LP.SORT_PAGE_SQL),
    (LP.log_retention, LP.LOG_RETENTION_SQL),
    (LP.flatten_import_responses, LP.FLATTEN_IMPORT_RESPONSES_SQL),
    (LP.async_job_status, LP.ASYNC_JOB_STATUS_SQL),
    (RP.select_where, RP.SELECT_WHERE_SQL),
    (RP.purge_rows, RP.PURGE_ROWS_SQL),
    (RP.normalize_blanks, RP.NORMALIZE_BLANKS_SQL),
    (RP.dependency_status, RP.DEPENDENCY_STATUS_SQL),
    (RP.in_submission_window, RP.IN_SUBMISSION_WINDOW_SQL),
    (RP.check_allowed_sources, RP.CHECK_ALLOWED_SOURCES_SQL),
    (RP.request_dispatch, RP.REQUEST_DISPATCH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, scale, query, sql):
    base = data_dir(scale)
    assert_same(query(spark, base), sql, base)


def test_replay_ids_are_fresh_and_stable(spark):
    base = data_dir("odd")
    a = {r.submission_id: r.new_task_id for r in LP.replay_failed_submissions(spark, base).collect()}
    b = {r.submission_id: r.new_task_id for r in LP.replay_failed_submissions(spark, base).collect()}
    state = {r.submission_id: r for r in LP.delivery_ledger(spark, base).collect()}
    assert a == b and len(set(a.values())) == len(a)
    assert set(a) == {k for k, r in state.items() if r.status == "failed" and r.payload is not None}


def test_assign_uids(spark):
    rows = [(1, "Abcdefghij1"), (2, "1bcdefghij1"), (3, ""), (4, "short"), (5, None), (6, "Abcdefghij1 ")]
    df = spark.createDataFrame(rows, "id bigint, uid string")
    got = {r.id: r for r in R.assign_uids(df).collect()}
    assert got[1].uid == "Abcdefghij1" and got[1].uid_valid
    assert got[2].uid == "1bcdefghij1" and got[2].uid_valid
    import re

    generated = [got[i].uid for i in (3, 4, 5, 6)]
    assert all(re.match(STRICT_UID.replace("\\z", "$"), u) for u in generated)
    assert len(set(generated)) == 4
    again = {r.id: r.uid for r in R.assign_uids(df).collect()}
    assert again == {k: v.uid for k, v in got.items()}


def test_copy_status_cases(spark):
    status = {"1": {"status": "completed", "errors": "", "retries": 2, "statusCode": "200", "response": ""},
              "2": {"status": "failed", "errors": "x", "retries": 3, "statusCode": "503", "response": ""},
              "3": {"status": "", "errors": "", "retries": 1, "statusCode": "", "response": ""}}
    df = spark.createDataFrame([(1, [1, 2, 3, 4], json.dumps(status)), (2, [5], None)], "id bigint, cc_servers array<bigint>, cc_servers_status string")
    got = {r.id: r for r in R.copy_status(df).collect()}
    assert got[1].failed_copies == [2, 3]
    reset = json.loads(got[1].reset_status)
    assert reset["2"]["retries"] == 0 and reset["3"]["retries"] == 0 and reset["1"]["retries"] == 2 and "4" not in reset
    assert json.loads(got[2].initial_status) == {"5": {"status": "", "errors": "", "retries": 0, "statusCode": "", "response": ""}}
    assert got[2].failed_copies == [] and got[2].reset_status is None


def test_submission_window_does_not_wrap(spark):
    servers = spark.createDataFrame([(1, "a", 18, 24), (2, "b", 22, 4)], "id bigint, name string, start_submission_period int, end_submission_period int")
    servers = servers.selectExpr("*", "false AS suspended", "CAST(NULL AS array<bigint>) AS allowed_sources")
    reqs = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1, 23, 30)), (2, 2, dt.datetime(2024, 1, 1, 23, 30)), (3, 9, dt.datetime(2024, 1, 1, 1))], "id bigint, destination bigint, created timestamp")
    got = {r.id: r.in_window for r in R.in_submission_window(reqs, servers).collect()}
    assert got == {1: True, 2: False, 3: None}


def _cron_field(text: str, lo: int, hi: int):
    out = set()
    for item in text.split(","):
        step = 1
        if "/" in item:
            item, s = item.split("/")
            step = int(s)
        if item == "*":
            a, b = lo, hi
        elif "-" in item:
            a, b = map(int, item.split("-"))
        else:
            if step != 1:
                raise ValueError(item)
            a = b = int(item)
        if step <= 0 or a < lo or b > hi or a > b:
            raise ValueError(item)
        out |= set(range(a, b + 1, step))
    return out


def _cron_matches(rule, ts: dt.datetime) -> bool:
    """Brute-force five-field matcher, day of month and weekday both required."""
    if rule is None or len(rule.split()) != 5:
        return False
    bounds = [(0, 59), (0, 23), (1, 31), (1, 12), (0, 7)]
    try:
        sets = [_cron_field(f, lo, hi) for f, (lo, hi) in zip(rule.split(), bounds)]
    except ValueError:
        return False
    dow = (ts.weekday() + 1) % 7
    return ts.minute in sets[0] and ts.hour in sets[1] and ts.day in sets[2] and ts.month in sets[3] and (dow in sets[4] or (dow == 0 and 7 in sets[4]))


def test_cron_matches_brute_force(spark):
    servers = spark.read.parquet(f"{data_dir('sf0.001')}/servers.parquet")
    rules = [(r.id, r.cron_expression) for r in servers.collect()] + [(99, "*/20 0-6/2 1,15 * 1-5"), (98, "0 0 1 * 1")]
    srv = spark.createDataFrame(rules, "id bigint, cron_expression string")
    stamps = [dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 8, 0, 0), dt.datetime(2024, 1, 15, 4, 40), dt.datetime(2024, 3, 31, 22, 0), dt.datetime(2024, 2, 29, 8, 30)]
    stamps += [dt.datetime(2024, 1, 1) + dt.timedelta(minutes=37 * i) for i in range(300)]
    reqs = spark.createDataFrame(list(enumerate(stamps)), "id bigint, created timestamp")
    hits, _ = R.match_cron_windows(reqs, srv)
    got = {(r.id, r.server_id) for r in hits.collect()}
    want = {(i, sid) for i, ts in enumerate(stamps) for sid, rule in rules if _cron_matches(rule, ts)}
    assert got == want
    assert (0, 98) in got and (1, 98) not in got
