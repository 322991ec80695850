"""Routed-request jobs over a folder of hub tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.operators import routing as R
from reportkit.operators.maintenance import purge_partitions
from reportkit.sources.tables import read_table


def select_where(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed requests retried at least twice and created before 2025."""
    conditions = [("status", "EQ", "failed"), ("retries", "GE", 2), ("created", "LT", F.to_timestamp(F.lit("2025-01-01T00:00:00Z")))]
    return R.select_where(read_table(spark, base_dir, "requests"), ["id", "status", "retries", "created", "destination"], conditions)


SELECT_WHERE_SQL = """
SELECT id, status, retries, created, destination FROM requests
WHERE status = 'failed' AND retries >= 2 AND created < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""


def purge_rows(spark: SparkSession, base_dir: str, batch_ids: tuple[str, ...] = ("B000000", "B000003")) -> DataFrame:
    """Requests left after deleting the given batches."""
    remaining, _ = R.purge_batches(read_table(spark, base_dir, "requests"), list(batch_ids))
    return remaining.select("id", "batchid")


PURGE_ROWS_SQL = "SELECT id, batchid FROM requests WHERE batchid IS NULL OR batchid NOT IN ('B000000', 'B000003')"


def run_purge_partitions(spark: SparkSession, table_dir: str, out_dir: str, ids: list[int] = (), batches: list[str] = (), districts: list[str] = ()) -> dict:
    """Delete requests by id, batch or district from a request table stored by ``_date``.

    Writes the touched dates anew into ``out_dir`` and reports how many requests were removed;
    :func:`reportkit.operators.maintenance.read_purged` reads what is left.
    """
    return purge_partitions(spark.read.parquet(table_dir), "_date", R.requests_of(ids, batches, districts), out_dir)


def run_purge_rows(spark: SparkSession, base_dir: str, out_dir: str, batch_ids: list[str]) -> int:
    """Write the remaining requests as a new snapshot and return the number removed."""
    requests = read_table(spark, base_dir, "requests")
    remaining, removed = R.purge_batches(requests, batch_ids)
    remaining.write.parquet(out_dir)
    return removed.count()


def assign_uids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid request UIDs kept; every other request gets a stable generated UID."""
    return R.assign_uids(read_table(spark, base_dir, "requests"))


def normalize_blanks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blank request fields as NULLs with simple reporting fallbacks."""
    return R.normalize_blanks(read_table(spark, base_dir, "requests"))


NORMALIZE_BLANKS_SQL = """
SELECT id, nullif(week, '') AS week, nullif(month, '') AS month, nullif(batchid, '') AS batchid,
  coalesce(nullif(batchid, ''), nullif(submissionid, ''), nullif(uid, '')) AS label,
  coalesce(len(json_keys(cc_servers_status)), 0)::INT AS cc_status_entries, nullif(year, 0) AS year
FROM requests
"""


def dependency_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """The status of the request each request depends on, one hop."""
    return R.dependency_status(read_table(spark, base_dir, "requests"))


DEPENDENCY_STATUS_SQL = """
SELECT r.id, r.depends_on, CASE WHEN r.depends_on IS NULL THEN '' ELSE d.status END AS dependency_status
FROM requests r LEFT JOIN requests d ON d.id = r.depends_on
"""


def in_submission_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each request was created inside its destination's submission hours."""
    return R.in_submission_window(read_table(spark, base_dir, "requests"), read_table(spark, base_dir, "servers"))


IN_SUBMISSION_WINDOW_SQL = """
SELECT r.id, r.destination, hour(r.created)::INT AS created_hour,
  CASE WHEN s.id IS NOT NULL THEN s.start_submission_period <= hour(r.created) AND hour(r.created) <= s.end_submission_period END AS in_window
FROM requests r LEFT JOIN servers s ON s.id = r.destination
"""


def check_allowed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each request's source may send to its destination, with the allow-list as names."""
    return R.check_allowed_sources(read_table(spark, base_dir, "requests"), read_table(spark, base_dir, "servers"))


CHECK_ALLOWED_SOURCES_SQL = """
WITH names AS (
  SELECT s.id AS server_id, coalesce(string_agg(n.name, ',' ORDER BY e.pos), '') AS allowed_names
  FROM servers s LEFT JOIN LATERAL (SELECT unnest(s.allowed_sources) AS src, generate_subscripts(s.allowed_sources, 1) AS pos) e ON true
  LEFT JOIN servers n ON n.id = e.src
  WHERE s.allowed_sources IS NOT NULL GROUP BY s.id
)
SELECT r.id, CASE WHEN s.id IS NOT NULL AND s.allowed_sources IS NOT NULL THEN list_contains(s.allowed_sources, r.source) END AS allowed,
  CASE WHEN s.id IS NOT NULL AND s.allowed_sources IS NOT NULL THEN names.allowed_names END AS allowed_names
FROM requests r LEFT JOIN servers s ON s.id = r.destination LEFT JOIN names ON names.server_id = s.id
"""


def copy_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Initial, failed and reset copy statuses of every request with extra copies."""
    return R.copy_status(read_table(spark, base_dir, "requests"))


def request_dispatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which routed requests may be sent, with the checks that decide it."""
    return R.request_dispatch(read_table(spark, base_dir, "requests"), read_table(spark, base_dir, "servers"))


REQUEST_DISPATCH_SQL = """
WITH base AS (
  SELECT r.id, r.status, r.cc_servers, r.cc_servers_status, s.id AS sid, s.suspended,
    CASE WHEN s.id IS NOT NULL AND s.allowed_sources IS NOT NULL THEN list_contains(s.allowed_sources, r.source) END AS allowed,
    CASE WHEN s.id IS NOT NULL THEN s.start_submission_period <= hour(r.created) AND hour(r.created) <= s.end_submission_period END AS in_window,
    CASE WHEN r.depends_on IS NULL THEN '' ELSE d.status END AS dependency_status
  FROM requests r LEFT JOIN servers s ON s.id = r.destination LEFT JOIN requests d ON d.id = r.depends_on
)
SELECT id, allowed, in_window, dependency_status,
  list_filter(cc_servers, lambda c: coalesce(left(json_extract_string(cc_servers_status, '$."' || c || '".statusCode'), 1) IN ('4', '5')
    OR json_extract_string(cc_servers_status, '$."' || c || '".status') = '', false)) AS failed_copies,
  coalesce(status = 'ready' AND sid IS NOT NULL AND NOT coalesce(suspended, false) AND coalesce(allowed, true) AND coalesce(in_window, false)
    AND dependency_status IN ('', 'completed'), false) AS send
FROM base
"""


def match_cron_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request tagged with the servers whose cron schedule matches its creation minute."""
    hits, _ = R.match_cron_windows(read_table(spark, base_dir, "requests"), read_table(spark, base_dir, "servers"))
    return hits
