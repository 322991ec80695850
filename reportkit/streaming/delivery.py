"""Continuous delivery: send reports as they arrive and log every outcome in the ledger once.

Two jobs share the work. :func:`run_delivery_stream` takes in the reports of a batch, leaves their value
sets in the outbox and logs what the recorded replies say. Where replies come later than the
batch, :func:`run_reply_stream` joins the outbox with the replies as both grow, and logs a payload as
failed when its reply does not come in time.

A batch writes into folders of its own and replaces them when it runs again, so neither a failure
nor a restart loses or repeats an event.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.times import utc_date
from reportkit.operators import delivery as D
from reportkit.operators import intake as I
from reportkit.operators import ledger as L
from reportkit.streaming.jobs import _batch_path, _use_rocksdb

OUTBOX_STREAM = "submission_id bigint, destination string, payload string, payload_key string, sent_at timestamp"
REPLY_STREAM = "submission_id bigint, http_status int, body string, answered_at timestamp"


def _month(time: Column) -> Column:
    return F.coalesce(F.year(utc_date(time)) * 100 + F.month(utc_date(time)), F.lit(0))


def _not_sent_before(batch: DataFrame, sent_dir: str, batch_id: int) -> DataFrame:
    """The batch's submissions that no earlier batch has taken in.

    A copy keeps the time it was received, so only the list of that month can name it. The list is on
    storage: nothing has to be kept in memory, however late a copy lands.
    """
    batch = batch.dropDuplicates(["submission_id"])
    months = [r[0] for r in batch.select(_month(F.col("received_at"))).distinct().collect()]
    if not batch_id or not months:
        return batch
    sent = batch.sparkSession.read.schema("submission_id bigint, batch_id bigint, month int").parquet(sent_dir)
    earlier = sent.filter((F.col("batch_id") < batch_id) & F.col("month").isin(months))
    return batch.join(earlier.select("submission_id"), "submission_id", "left_anti").select(*batch.columns)


def _outcome_events(outcomes: DataFrame, time: Column) -> DataFrame:
    """An attempt and an update for every outcome."""
    status = F.when(F.col("delivered"), F.coalesce("status", F.lit(""))).otherwise(F.lit("failed"))
    update = L.new_events(outcomes, "update", status, time, errors=F.col("error"), response=F.col("response"), outbound_payload=F.col("payload"))
    return L.new_events(outcomes, "attempt", None, time).unionByName(update)


def run_delivery_stream(stream: DataFrame, mappings: Callable[[], DataFrame], replies: Callable[[], DataFrame], out_dir: str, checkpoint: str, complete_date: str, trigger: dict | None = None):
    """Start delivering a stream of submissions.

    Each batch writes the ``quarantine`` of invalid reports, the ``outbox`` and three ``ledger`` events for
    each valid report: an insert when it was received, an attempt and an update with its outcome.
    ``mappings`` and ``replies`` are read anew for every batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _not_sent_before(batch, f"{out_dir}/sent", batch_id)
        checked = I.report_fields(I.validate_submissions(new), "body", "valid", "errors").persist(StorageLevel.MEMORY_AND_DISK)
        valid = checked.filter("valid")
        checked.filter("NOT valid").select("submission_id", "received_at", "source_app", "body", "errors").write.mode("overwrite").parquet(_batch_path(f"{out_dir}/quarantine", batch_id))
        sets = I.value_sets_of(valid, mappings(), complete_date).select("submission_id", F.lit("dataValueSets").alias("destination"), I.value_set_payload().alias("payload"))
        outbox = D.write_outbox(sets, _batch_path(f"{out_dir}/outbox", batch_id), mode="overwrite")
        outcomes = D.answered(outbox, replies()).join(outbox.select("submission_id", "payload"), "submission_id").join(valid.select("submission_id", "received_at"), "submission_id")
        # The outcome is the later event even where the sender's clock is ahead.
        now = F.greatest(F.current_timestamp(), F.col("received_at") + F.expr("INTERVAL 1 SECOND"))
        events = L.new_events(valid, "insert", "queued", F.col("received_at"), payload=F.col("body")).unionByName(_outcome_events(outcomes, now))
        events.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/ledger", batch_id))
        sent = checked.select("submission_id", _month(F.col("received_at")).alias("month"))
        sent.repartition("month").write.mode("overwrite").partitionBy("month").parquet(_batch_path(f"{out_dir}/sent", batch_id))
        checked.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_reply_stream(outbox: DataFrame, replies: DataFrame, out_dir: str, checkpoint: str, timeout: str = "1 hour", lateness: str = "10 minutes", trigger: dict | None = None):
    """Start logging the outcomes of a growing outbox from a growing table of replies.

    Takes streams with the columns of OUTBOX_STREAM and REPLY_STREAM. The first reply that comes within
    ``timeout`` of sending counts. Without one the payload has failed; this is logged once both streams
    are past that time, by ``lateness`` more. State is kept only that long.
    """
    _use_rocksdb(outbox.sparkSession)
    first = replies.withWatermark("answered_at", lateness).dropDuplicatesWithinWatermark(["submission_id"])
    answers = first.select(F.col("submission_id").alias("_answered"), "http_status", "body", "answered_at")
    in_time = F.expr(f"_answered = submission_id AND answered_at BETWEEN sent_at AND sent_at + INTERVAL {timeout}")
    joined = outbox.withWatermark("sent_at", lateness).join(answers, in_time, "leftOuter")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        times = batch.select("payload_key", "payload", F.coalesce("answered_at", F.col("sent_at") + F.expr(f"INTERVAL {timeout}")).alias("time"))
        outcomes = D.recorded_outcomes(batch.select("submission_id", "destination", "payload", "payload_key", "http_status", "body")).join(times, "payload_key")
        _outcome_events(outcomes, F.col("time")).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/ledger", batch_id))
        batch.unpersist()

    writer = joined.writeStream.outputMode("append").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_delivery_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """All events that the batches of a delivery or reply stream have logged under ``out_dir``."""
    return spark.read.option("basePath", f"{out_dir}/ledger").parquet(f"{out_dir}/ledger/batch_id=*").select(*L.EVENT_COLUMNS)


def delivery_outcomes(events: DataFrame) -> DataFrame:
    """Each submission in the ledger with its latest status and the number of attempts."""
    attempts = F.when(F.col("last_attempt_at").isNull(), 0).otherwise(F.col("retry_count") + 1)
    return L.submission_state(events).select("submission_id", "submitted_at", "status", attempts.cast("bigint").alias("attempts"), "errors")
