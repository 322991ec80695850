"""Jobs that persist their outputs: every output is written and the counts add up."""

from __future__ import annotations

from oracle import data_dir
from pyspark.sql import functions as F

from reportkit.plans import budget, ledger, mappings, orgunits, routing


def test_budget_sync_rejects_and_requests(spark, scratch):
    base = data_dir("odd")
    counts = budget.run_budget_outturn_sync(spark, base, scratch)
    rejected = spark.read.parquet(f"{scratch}/rejects")
    assert rejected.filter(F.col("reject_reason").isNull()).count() == 0
    assert counts["rejects"] > 0 and spark.read.json(f"{scratch}/requests").count() == counts["facts"]


def test_org_unit_jobs(spark, scratch):
    base = data_dir("odd")
    loaded = orgunits.run_org_unit_load(spark, base, f"{scratch}/load")
    total = spark.read.parquet(f"{base}/org_units.parquet").count()
    assert loaded["loaded"] + loaded["failed"] == total
    exported = orgunits.run_export_org_metadata(spark, base, f"{scratch}/export")
    assert exported["units"] == loaded["loaded"]


def test_ledger_jobs(spark, scratch):
    base = data_dir("odd")
    replay = ledger.run_replay(spark, base, f"{scratch}/replay", "2026-01-15T00:00:00Z")
    assert replay["requeued"] == spark.read.parquet(f"{scratch}/replay/events").filter(F.col("status") == "queued").count()
    kept = ledger.run_log_retention(spark, base, f"{scratch}/retention", "2025-12-01T00:00:00Z")
    total = spark.read.parquet(f"{base}/delivery_log.parquet").count()
    assert kept["events_removed"] + spark.read.parquet(f"{scratch}/retention").count() == total
    assert ledger.run_delivery_ledger(spark, base, f"{scratch}/state") == ledger.delivery_ledger(spark, base).count()


def test_mapping_and_request_jobs(spark, scratch):
    base = data_dir("odd")
    mappings.run_export_mappings(spark, base, f"{scratch}/file")
    counts = mappings.run_mapping_import(spark, f"{scratch}/file", f"{scratch}/store")
    assert counts["inserted"] + counts["skipped"] == spark.read.parquet(f"{base}/mappings.parquet").count()
    removed = routing.run_purge_rows(spark, base, f"{scratch}/requests", ["B000000", "B000003"])
    assert removed + spark.read.parquet(f"{scratch}/requests").count() == spark.read.parquet(f"{base}/requests.parquet").count()
