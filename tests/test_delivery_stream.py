"""Delivery as a stream: each report is sent and logged once, across batches and restarts, and late replies count."""

from __future__ import annotations

import datetime as dt

from oracle import normalise
from pyspark.sql import functions as F
from reportkit.streaming import delivery as SD

OUTCOME = ["submission_id", "submitted_at", "status", "attempts", "failed"]


def _outcomes(events):
    found = SD.delivery_outcomes(events).withColumn("failed", F.col("errors").isNotNull())
    return normalise([tuple(r) for r in found.select(*OUTCOME).collect()])


def test_replies_that_come_later_or_never(spark, scratch):
    start = dt.datetime(2024, 5, 1, 12)
    at = lambda minutes: start + dt.timedelta(minutes=minutes)

    def land_and_run(sent, answered):
        rows = [(i, "sets", "{}", f"key {i}", at(m)) for i, m in sent]
        spark.createDataFrame(rows, SD.OUTBOX_STREAM).coalesce(1).write.mode("append").parquet(f"{scratch}/outbox")
        spark.createDataFrame([(i, code, '{"status": "OK"}', at(m)) for i, code, m in answered], SD.REPLY_STREAM).coalesce(1).write.mode("append").parquet(f"{scratch}/replies")
        outbox = spark.readStream.schema(SD.OUTBOX_STREAM).parquet(f"{scratch}/outbox")
        replies = spark.readStream.schema(SD.REPLY_STREAM).parquet(f"{scratch}/replies")
        SD.run_reply_stream(outbox, replies, scratch, f"{scratch}/checkpoint").awaitTermination()
        events = SD.read_delivery_ledger(spark, scratch)
        assert events.groupBy("submission_id", "event").count().filter("count > 1").count() == 0
        return {r["submission_id"]: r["status"] for r in events.filter("event = 'update'").collect()}

    assert land_and_run([(1, 0), (2, 1), (3, 2), (4, 3)], [(1, 200, 1)]) == {1: "OK"}
    # The second reply to 1 changes nothing, 2 is answered late, 3 is refused.
    assert land_and_run([(5, 5)], [(2, 201, 50), (1, 500, 4), (3, 503, 20)]) == {1: "OK", 2: "OK", 3: "failed"}
    # Time has passed: 4 and 5 were never answered.
    done = land_and_run([(6, 300)], [(6, 200, 301)])
    assert done == {1: "OK", 2: "OK", 3: "failed", 4: "failed", 5: "failed", 6: "OK"}
