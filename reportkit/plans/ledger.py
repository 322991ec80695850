"""Delivery ledger jobs: current state, listings, replay, retention and import replies."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportkit.operators import ledger as L
from reportkit.operators.ordering import with_position
from reportkit.session import checkpoint_root
from reportkit.sources.tables import read_table

# Current state per submission, in SQL: latest non-null field by (event_time, event_id).
STATE_SQL = """
ev AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS _rn FROM delivery_log) WHERE _rn = 1),
state AS (
  SELECT submission_id,
    min(event_time) FILTER (WHERE event = 'insert') AS submitted_at,
    arg_max(status, (event_time, event_id)) FILTER (WHERE event <> 'poll' AND status IS NOT NULL) AS status,
    arg_max(task_id, (event_time, event_id)) FILTER (WHERE event <> 'poll' AND task_id IS NOT NULL) AS task_id,
    arg_max(payload, (event_time, event_id)) FILTER (WHERE event <> 'poll' AND payload IS NOT NULL) AS payload,
    arg_max(outbound_payload, (event_time, event_id)) FILTER (WHERE event <> 'poll' AND outbound_payload IS NOT NULL) AS outbound_payload,
    arg_max(response, (event_time, event_id)) FILTER (WHERE event <> 'poll' AND response IS NOT NULL) AS response,
    arg_max(errors, (event_time, event_id)) FILTER (WHERE event <> 'poll' AND errors IS NOT NULL) AS errors,
    greatest(count(*) FILTER (WHERE event = 'attempt') - 1, 0)::INT AS retry_count,
    max(event_time) FILTER (WHERE event = 'attempt') AS last_attempt_at
  FROM ev GROUP BY submission_id
)"""


def delivery_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every submission folded from the ledger's events."""
    return L.submission_state(read_table(spark, base_dir, "delivery_log"))


DELIVERY_LEDGER_SQL = "WITH" + STATE_SQL + "\nSELECT * FROM state"


def run_delivery_ledger(spark: SparkSession, base_dir: str, out_dir: str) -> int:
    """Write the state table to ``out_dir`` (a new snapshot); a rerun on the same events writes the same rows."""
    delivery_ledger(spark, base_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir).count()


def filter_submission_log(
    spark: SparkSession,
    base_dir: str,
    status: str | None = "failed",
    date_from: str = "2025-11-01",
    date_to: str = "2025-11-30",
    task_id: str | None = None,
    submission_id: int | None = None,
) -> DataFrame:
    """Submissions made within whole UTC days ``date_from``..``date_to``, newest first.

    Equal dates select one day. ``status``, ``task_id`` and ``submission_id`` narrow the list where given.
    """
    state = L.submission_state(read_table(spark, base_dir, "delivery_log"))
    lo = F.to_timestamp(F.lit(date_from))
    hi = F.to_timestamp(F.date_add(F.to_date(F.lit(date_to)), 1))
    hits = state.filter((F.col("submitted_at") >= lo) & (F.col("submitted_at") < hi))
    for column, wanted in (("status", status), ("task_id", task_id), ("submission_id", submission_id)):
        if wanted is not None:
            hits = hits.filter(F.col(column) == wanted)
    ranked = with_position(hits.select("submission_id", "submitted_at", "status", "task_id", "errors"), [F.col("submitted_at").desc(), F.col("submission_id").desc()])
    return ranked.select("submission_id", "submitted_at", "status", "task_id", "errors", "position")


FILTER_SUBMISSION_LOG_SQL = (
    "WITH"
    + STATE_SQL
    + """
SELECT submission_id, submitted_at, status, task_id, errors,
  row_number() OVER (ORDER BY submitted_at DESC, submission_id DESC)::INT AS position
FROM state WHERE status = 'failed' AND submitted_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00' AND submitted_at < TIMESTAMPTZ '2025-12-01 00:00:00+00'"""
)


def sort_page(spark: SparkSession, base_dir: str, status: str = "failed", page: int = 3, size: int = 20) -> DataFrame:
    """One page of submissions with a status, newest first (NULL times first), with total and page count.

    The page is a top-k: each partition keeps at most ``page * size`` rows.
    The ledger is folded once; its matching rows are checkpointed to the
    session's checkpoint folder and both counted and paged from there.
    """
    state = L.submission_state(read_table(spark, base_dir, "delivery_log"))
    # Fold the ledger once: the matching rows are checkpointed, then counted and paged.
    checkpoint_root(spark)
    hits = state.filter(F.col("status") == status).select("submission_id", "submitted_at", "status").checkpoint(eager=True)
    total = hits.count()
    pages = -(-total // size)
    order = [F.col("submitted_at").desc_nulls_first(), F.col("submission_id").desc()]
    rows = hits.orderBy(*order).offset((page - 1) * size).limit(size)
    pos = F.row_number().over(Window.orderBy(*order)) + (page - 1) * size
    return rows.select(
        "submission_id",
        "submitted_at",
        "status",
        pos.cast("int").alias("position"),
        F.lit(total).cast("bigint").alias("total"),
        F.lit(pages).cast("int").alias("pages"),
    )


SORT_PAGE_SQL = (
    "WITH"
    + STATE_SQL
    + """,
hits AS (SELECT *, row_number() OVER (ORDER BY submitted_at DESC NULLS FIRST, submission_id DESC) AS position,
         count(*) OVER () AS total FROM state WHERE status = 'failed')
SELECT submission_id, submitted_at, status, position::INT AS position, total::BIGINT AS total, ceil(total / 20)::INT AS pages
FROM hits WHERE position BETWEEN 41 AND 60"""
)


def replay_candidates(delivery_log: DataFrame, task_ids: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(replays, failed without payload) from the current state; with ``task_ids``, of these tasks alone.

    The new task id is derived from the submission and the event that made it
    fail, so a retried task computes the same id and a later failure a new one.
    """
    events = L.distinct_events(delivery_log)
    state = L.fold_state(events)
    last_event = events.filter(F.col("event") != "poll").groupBy("submission_id").agg(F.max(F.struct("event_time", "event_id")).alias("_last"))
    failed = state.filter(F.col("status") == "failed").join(last_event, "submission_id", "left")
    if task_ids is not None:
        failed = failed.filter(F.col("task_id").isin(task_ids))
    digest = F.sha2(F.concat_ws(":", F.lit("replay"), F.col("submission_id").cast("string"), F.col("_last.event_id").cast("string")), 256)
    uuid_like = F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4), F.substring(digest, 17, 4), F.substring(digest, 21, 12))
    replays = failed.filter(F.col("payload").isNotNull()).select("submission_id", "payload", uuid_like.alias("new_task_id"))
    no_payload = failed.filter(F.col("payload").isNull()).select("submission_id")
    return replays, no_payload


def replay_failed_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failed submission with a stored payload, under a new task id."""
    replays, _ = replay_candidates(read_table(spark, base_dir, "delivery_log"))
    return replays


def run_replay(spark: SparkSession, base_dir: str, out_dir: str, as_of: str, task_ids: list[str] | None = None) -> dict:
    """Append a 'queued' update event per replay under ``out_dir`` and report counts."""
    log = read_table(spark, base_dir, "delivery_log")
    replays, no_payload = replay_candidates(log, task_ids)
    replays.write.parquet(f"{out_dir}/replays")
    written = spark.read.parquet(f"{out_dir}/replays")
    events = L.new_events(written, "update", "queued", F.to_timestamp(F.lit(as_of)), task_id=F.col("new_task_id"))
    events.write.parquet(f"{out_dir}/events")
    return {"requeued": written.count(), "failed": no_payload.count()}


def log_retention(spark: SparkSession, base_dir: str, cutoff: str = "2025-12-01T00:00:00Z") -> DataFrame:
    """Ledger events left after purging submissions inserted before ``cutoff``."""
    remaining, _ = L.purge_before(read_table(spark, base_dir, "delivery_log"), cutoff)
    return remaining


LOG_RETENTION_SQL = """
WITH firsts AS (SELECT submission_id, min(event_time) AS t FROM delivery_log WHERE event = 'insert' GROUP BY submission_id)
SELECT * FROM delivery_log WHERE submission_id NOT IN (SELECT submission_id FROM firsts WHERE t < TIMESTAMPTZ '2025-12-01 00:00:00+00')
"""


def run_log_retention(spark: SparkSession, base_dir: str, out_dir: str, cutoff: str) -> dict:
    """Write the remaining ledger as a new snapshot and report what was removed."""
    log = read_table(spark, base_dir, "delivery_log")
    remaining, purged = L.purge_before(log, cutoff)
    remaining.write.parquet(out_dir)
    kept = spark.read.parquet(out_dir).count()
    return {"submissions_removed": purged.count(), "events_removed": log.count() - kept}


def flatten_import_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status, counts and conflicts of every import reply recorded on the ledger."""
    return L.import_summaries(read_table(spark, base_dir, "delivery_log"))


FLATTEN_IMPORT_RESPONSES_SQL = """
WITH ev AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS _rn FROM delivery_log) WHERE _rn = 1),
r AS (SELECT event_id, submission_id, response::JSON AS j FROM ev WHERE event = 'update' AND json_valid(response) AND json_type(response) = 'OBJECT'),
s AS (SELECT event_id, submission_id,
        CASE WHEN json_type(j, '$.response') = 'OBJECT' AND json_extract(j, '$.response.importCount') IS NOT NULL THEN json_extract(j, '$.response')
             WHEN json_extract(j, '$.importCount') IS NOT NULL THEN j END AS s FROM r)
SELECT event_id, submission_id, json_extract_string(s, '$.status') AS status,
  TRY_CAST(json_extract(s, '$.importCount.imported') AS INT) AS imported, TRY_CAST(json_extract(s, '$.importCount.updated') AS INT) AS updated,
  TRY_CAST(json_extract(s, '$.importCount.ignored') AS INT) AS ignored, TRY_CAST(json_extract(s, '$.importCount.deleted') AS INT) AS deleted,
  coalesce(CAST(json_extract(s, '$.conflicts') AS STRUCT(object VARCHAR, value VARCHAR)[]), []) AS conflicts
FROM s WHERE s IS NOT NULL
"""


def async_job_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every asynchronous import job: have notifications appeared, and has one completed it."""
    return L.job_status(read_table(spark, base_dir, "delivery_log"))


ASYNC_JOB_STATUS_SQL = """
WITH ev AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS _rn FROM delivery_log) WHERE _rn = 1),
jobs AS (SELECT DISTINCT submission_id, json_extract_string(response, '$.response.id') AS job_id FROM ev
         WHERE event = 'update' AND json_valid(response) AND json_type(response, '$.response') = 'OBJECT'
           AND json_extract(response, '$.response.jobType') IS NOT NULL AND json_extract(response, '$.response.id') IS NOT NULL),
polls AS (SELECT json_extract_string(response, '$.job') AS job_id,
            coalesce(json_array_length(response, '$.notifications'), 0) > 0 AS has_notes,
            coalesce(list_bool_or(list_transform(CAST(json_extract(response, '$.notifications') AS JSON[]),
                     lambda n: coalesce(TRY_CAST(json_extract(n, '$.completed') AS BOOLEAN), false))), false) AS completes
          FROM ev WHERE event = 'poll' AND json_valid(response) AND json_type(response) = 'OBJECT' AND json_extract(response, '$.job') IS NOT NULL),
pj AS (SELECT job_id, bool_or(has_notes) AS seen, bool_or(completes) AS done FROM polls GROUP BY job_id)
SELECT jobs.submission_id, jobs.job_id, coalesce(pj.seen, false) AS seen, coalesce(pj.done, false) AS done
FROM jobs LEFT JOIN pj USING (job_id)
"""
