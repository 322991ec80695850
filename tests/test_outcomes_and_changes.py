"""Worked cases for delivery outcomes, copy statuses, patches, upserts, mapping files and project plans."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest
from oracle import data_dir
from pyspark.sql import functions as F

from reportkit.operators import changes as C
from reportkit.operators import routing as R
from reportkit.plans import mappings as MP


def test_copy_status_keeps_what_it_does_not_reset(spark):
    status = {"1": {"status": "failed", "statusCode": "500", "retries": 3, "note": [1]}, "2": {"status": "ok", "retries": 2}, "9": "text"}
    requests = spark.createDataFrame([(7, [1, 2, 1, 3], json.dumps(status)), (8, [1], None)], "id long, cc_servers array<long>, cc_servers_status string")
    got = {r.id: r for r in R.copy_status(requests).collect()}
    assert json.loads(got[7].reset_status) == {**status, "1": {**status["1"], "retries": 0}}
    assert got[7].failed_copies == [1, 1] and sorted(json.loads(got[7].initial_status)) == ["1", "2", "3"]
    assert got[8].reset_status is None and got[8].failed_copies == []


def test_patch_tests_tell_numbers_from_booleans():
    with pytest.raises(ValueError):
        C.apply_patch({"a": [True]}, [{"op": "test", "path": "/a", "value": [1]}])
    assert C.apply_patch({"a": 1}, [{"op": "test", "path": "/a", "value": 1.0}, {"op": "remove", "path": "/a"}]) == {}


def test_upsert_keeps_other_columns(spark):
    servers = spark.createDataFrame([(1, "u1", "a", "x", True), (2, "u2", "b", "y", False)], "id long, uid string, name string, url string, suspended boolean")
    rows = {r.name: r for r in R.upsert_by_key(servers, spark.createDataFrame([("b", "z"), ("c", "w")], "name string, url string")).collect()}
    assert rows["a"][:] == (1, "u1", "a", "x", True, "unchanged") and rows["b"][:] == (2, "u2", "b", "z", False, "updated")
    assert (rows["c"].id, rows["c"].url, rows["c"].suspended, rows["c"].action) == (3, "w", None, "inserted")


def test_mappings_leave_as_one_file_and_append_once(spark, scratch):
    base = data_dir("sf0.001")
    mappings = spark.read.parquet(f"{base}/mappings.parquet")
    MP.run_export_mappings(spark, base, f"{scratch}/file")
    assert len(glob.glob(f"{scratch}/file/*.csv")) == 1
    held = mappings.filter("id % 3 != 0 AND code IS NOT NULL")
    held.write.parquet(f"{scratch}/table")
    counts = MP.run_mapping_append(spark, f"{scratch}/file", f"{scratch}/table", "2026-01-15")
    table = spark.read.parquet(f"{scratch}/table")
    assert counts["inserted"] > 0 and counts["inserted"] + counts["skipped"] == mappings.count()
    assert table.count() == held.count() + counts["inserted"] == table.select("id").distinct().count()
    assert MP.run_mapping_append(spark, f"{scratch}/file", f"{scratch}/table", "2026-01-16")["inserted"] == 0


@pytest.mark.parametrize(
    ("op", "result"),
    [
        ({"op": "remove", "path": "/a/-1"}, None),
        ({"op": "replace", "path": "/a/01", "value": 0}, None),
        ({"op": "add", "path": "/a/+1", "value": 0}, None),
        ({"op": "remove", "path": "/a/-"}, None),
        ({"op": "test", "path": "/a/-1", "value": 2}, None),
        ({"op": "replace", "path": "", "value": [3]}, [3]),
        ({"op": "add", "path": "/a/-", "value": 3}, {"a": [1, 2, 3]}),
        ({"op": "remove", "path": "/a/0"}, {"a": [2]}),
    ],
)
def test_pointers_into_arrays(op, result):
    if result is None:
        with pytest.raises(ValueError):
            C.apply_patch({"a": [1, 2]}, [op])
    else:
        assert C.apply_patch({"a": [1, 2]}, [op]) == result


def test_patches_of_a_unit_rebuild_its_sendable_fields(spark):
    base = data_dir("odd")
    units = spark.read.parquet(f"{base}/org_units.parquet").dropDuplicates(["id"])
    patches = C.build_patches(units).withColumn("seq", F.lit(0))
    empty = units.select("id", F.lit("{}").alias("doc"))
    built = {r["id"]: json.loads(r["document"]) for r in C.apply_patches(empty, patches).collect()}
    for r in C.unit_documents(units).collect():
        fields = {k: v for k, v in json.loads(r["doc"]).items() if k not in C.INTERNAL_FIELDS}
        if not (isinstance(fields["geometry"], dict) and fields["geometry"].get("type")):
            del fields["geometry"]
        assert built[r["id"]] == fields
