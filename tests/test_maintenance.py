"""Upserts, purges, paging, extracts of all kinds, and times in sessions outside UTC."""

from __future__ import annotations

import json

import pytest
from oracle import assert_same, data_dir, normalise
from pyspark.sql import functions as F
from reportkit.operators import maintenance as M
from reportkit.operators import routing as R
from reportkit.plans import routing
from reportkit.plans.ledger import sort_page
from reportkit.sources.extracts import EXTRACTS, read_extracts
from reportkit.sources.tables import utc_date


def test_a_purge_rewrites_only_the_dates_it_touches(spark, scratch):
    requests = spark.read.parquet(f"{data_dir('sf0.01')}/requests.parquet").withColumn("_date", F.when(F.col("id") % 50 != 0, F.trunc(utc_date("created"), "month")))
    requests.write.partitionBy("_date").parquet(f"{scratch}/requests")
    stored = spark.read.parquet(f"{scratch}/requests")
    first = stored.orderBy("_date", "id").filter("_date IS NOT NULL").first()
    gone = stored.filter(R.requests_of([first["id"], 50], districts=[]))
    counts = routing.run_purge_partitions(spark, f"{scratch}/requests", f"{scratch}/purge", ids=[first["id"], 50])
    assert counts == {"removed": gone.count(), "rewritten": 2}
    left = M.read_purged(spark, stored, "_date", f"{scratch}/purge")
    assert normalise([tuple(r) for r in left.select("id", "_date").collect()]) == normalise([tuple(r) for r in stored.select("id", "_date").collect() if r["id"] not in (first["id"], 50)])
    moved = {r["_date"] for r in left.filter(F.input_file_name().contains("/purge/")).select("_date").distinct().collect()}
    assert moved == {first["_date"], None}

    counts = routing.run_purge_partitions(spark, f"{scratch}/requests", f"{scratch}/all", districts=[r["district"] for r in requests.select("district").distinct().collect()])
    assert counts["removed"] == requests.count() and M.read_purged(spark, stored, "_date", f"{scratch}/all").count() == 0
    assert routing.run_purge_partitions(spark, f"{scratch}/requests", f"{scratch}/none", batches=["no such batch"]) == {"removed": 0, "rewritten": 0}
    assert M.read_purged(spark, stored, "_date", f"{scratch}/none").count() == requests.count()


@pytest.mark.parametrize("order", [[("a", "asc"), ("b", "desc")], [("b", "asc")], [("a", "desc"), ("id", "desc")]])
def test_pages_follow_each_other(spark, order):
    rows = [(i, None if i % 5 == 0 else i % 3, None if i % 7 == 0 else f"{i % 4}") for i in range(60)]
    table = spark.createDataFrame(rows, "id int, a int, b string").repartition(4)
    found, last = [], None
    while page := M.page_after(table, order, "id", 7, last).collect():
        found += [tuple(r) for r in page]
        last = page[-1].asDict()
    want = sorted(rows)
    for name, direction in reversed(order):
        place = "iab".index(name[0])
        want.sort(key=lambda r: (r[place] is None, r[place] if r[place] is not None else 0 if name != "b" else ""), reverse=direction == "desc")
    assert found == want
    with pytest.raises(ValueError):
        M.page_after(table, [("a", "asc")], "id", 7, allowed=["b"])


@pytest.mark.parametrize("kind", EXTRACTS)
def test_extracts_of_every_kind(spark, tmp_path, kind):
    value = {"string": "é 1", "double": 1.5, "timestamp": "2024-05-01T00:00:00Z"}
    row = {f.name: value[f.dataType.typeName()] for f in EXTRACTS[kind]} | {"Unknown": 1}
    other = {name: None for name in row} | ({"Fiscal_Year": "2024"} if "Fiscal_Year" in row else {})
    (tmp_path / "bare.json").write_text(json.dumps([row, other], indent=1))
    (tmp_path / "wrapped.json").write_text(json.dumps({"data": {"rows": [row]}}))
    found = read_extracts(spark, str(tmp_path), kind)
    assert found.schema.names == EXTRACTS[kind].names and found.count() == 3
    assert found.filter(F.col(EXTRACTS[kind].names[1]).isNotNull()).count() == 2
    if "Fiscal_Year" in row:
        assert read_extracts(spark, str(tmp_path), kind, fiscal_year="2024").count() == 1


def test_times_are_utc_in_any_session(spark):
    base = data_dir("odd")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        windows = [tuple(r) for r in routing.in_submission_window(spark, base).collect()]
        hits = routing.match_cron_windows(spark, base).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same(spark.createDataFrame(windows, "id long, destination long, created_hour int, in_window boolean"), routing.IN_SUBMISSION_WINDOW_SQL, base)
    assert hits == routing.match_cron_windows(spark, base).count() > 0


def test_names_of_dropped_copies_are_listed(spark):
    servers = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    rows = [(1, "a", "b", ["x", "b", None, "y", "x"]), (2, "a", "b", None), (3, "a", "z", ["x"])]
    named = spark.createDataFrame(rows, "id long, source string, destination string, cc_servers array<string>").withColumns({"year": F.lit(None).cast("int"), "week": F.lit(""), "month": F.lit(""), "created": F.timestamp_seconds(F.lit(0))})
    routed, rejected = R.route_requests(named, servers)
    assert {r["id"]: (r["cc_servers"], r["dropped_cc"], r["dropped_names"]) for r in routed.collect()} == {1: ([2], 3, ["x", "y", "x"]), 2: ([], 0, [])}
    assert [tuple(r) for r in rejected.collect()] == [(3, "a", "z", "unknown destination")]
