"""Routed requests: listing, clean-up, identifiers and dispatch checks.

Requests grow with traffic; servers are a small dimension (tens of rows) that
is broadcast after a size check. Checks that need a server's allow-list or
cron rule are resolved on the server side first (one row per server) and
then equi-joined to the requests, so no request is paired with every server.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportkit.functions.columns import materialize
from reportkit.functions.cron import expand_rule
from reportkit.functions.text import blank_to_null, first_non_blank
from reportkit.functions.times import utc_date, utc_hour, utc_minute
from reportkit.functions.uids import is_uid, stable_uid
from reportkit.operators.joins import bounded_broadcast
from reportkit.operators.ordering import with_position

OPERATORS = {
    "EQ": lambda c, v: c == v,
    "GT": lambda c, v: c > v,
    "LT": lambda c, v: c < v,
    "GE": lambda c, v: c >= v,
    "LE": lambda c, v: c <= v,
}


def select_where(df: DataFrame, columns: list[str], conditions: list[tuple[str, str, object]]) -> DataFrame:
    """Project ``columns`` of rows meeting every (field, operator, value) condition.

    Operators are EQ, GT, LT, GE and LE (LT is strictly less). Fields must be
    columns of ``df``; values are literals, never spliced into SQL text.
    """
    cond = F.lit(True)
    for name, op, value in conditions:
        if name not in df.columns:
            raise ValueError(f"unknown field {name!r}")
        if op not in OPERATORS:
            raise ValueError(f"unknown operator {op!r}")
        cond = cond & OPERATORS[op](F.col(name), F.lit(value))
    for name in columns:
        if name not in df.columns:
            raise ValueError(f"unknown column {name!r}")
    return df.filter(cond).select(*columns)


def requests_of(ids: list[int] = (), batches: list[str] = (), districts: list[str] = ()) -> Column:
    """Whether a request has one of the ids, belongs to one of the batches or comes from one of the districts."""
    return F.coalesce(F.col("id").isin(list(ids)) | F.col("batchid").isin(list(batches)) | F.col("district").isin(list(districts)), F.lit(False))


def purge_batches(requests: DataFrame, batch_ids: list[str]) -> tuple[DataFrame, DataFrame]:
    """(remaining, removed) requests for the given batch ids (exact match)."""
    hit = F.col("batchid").isin(batch_ids)
    return requests.filter(~F.coalesce(hit, F.lit(False))), requests.filter(F.coalesce(hit, F.lit(False)))


def assign_uids(requests: DataFrame) -> DataFrame:
    """Keep valid UIDs; give every other request a stable UID derived from its id."""
    valid = is_uid(F.col("uid"))
    return requests.select("id", valid.alias("uid_valid"), F.when(valid, F.col("uid")).otherwise(stable_uid(F.col("id"), namespace="request")).alias("uid"))


def normalize_blanks(requests: DataFrame) -> DataFrame:
    """Blank request fields as NULLs, a display label, copy-status entry counts and a clean year."""
    entries = F.size(F.json_object_keys(F.col("cc_servers_status")))
    return requests.select(
        "id",
        blank_to_null("week").alias("week"),
        blank_to_null("month").alias("month"),
        blank_to_null("batchid").alias("batchid"),
        first_non_blank("batchid", "submissionid", "uid").alias("label"),
        F.coalesce(F.when(entries >= 0, entries), F.lit(0)).cast("int").alias("cc_status_entries"),
        F.when(F.col("year") != 0, F.col("year")).alias("year"),
    )


def with_dependency(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``dependency_status``: of the request depended on, one hop; '' without one, NULL if it is missing.

    Most requests depend on none. They stay out of the join, where they would all meet under one NULL key.
    """
    target = requests.select(F.col("id").alias("_dep_id"), F.col("status").alias("dependency_status"))
    dependent = df.filter(F.col("depends_on").isNotNull()).join(target, F.col("depends_on") == F.col("_dep_id"), "left").drop("_dep_id")
    return dependent.unionByName(df.filter(F.col("depends_on").isNull()).withColumn("dependency_status", F.lit("")))


def dependency_status(requests: DataFrame) -> DataFrame:
    """Status of the request each one depends on, one hop: '' without a dependency, NULL if it is missing."""
    return with_dependency(requests.select("id", "depends_on"), requests)


def _servers_by_destination(servers: DataFrame) -> DataFrame:
    cols = [F.col(c).alias(f"dst_{c}") for c in ("id", "name", "start_submission_period", "end_submission_period", "suspended", "allowed_sources")]
    return servers.select(*cols)


def with_destination(requests: DataFrame, servers: DataFrame) -> DataFrame:
    """Requests with their destination server's settings (``dst_*``; NULL when unknown)."""
    dst = bounded_broadcast(_servers_by_destination(servers))
    return requests.join(dst, requests["destination"] == dst["dst_id"], "left")


def window_check(df: DataFrame) -> Column:
    """Whether ``created`` (UTC hour) lies in the destination's inclusive window, no wrap; NULL if unknown."""
    hour = utc_hour(F.col("created"))
    return F.when(F.col("dst_id").isNotNull(), (F.col("dst_start_submission_period") <= hour) & (hour <= F.col("dst_end_submission_period")))


def in_submission_window(requests: DataFrame, servers: DataFrame) -> DataFrame:
    """Whether each request was created inside its destination's submission hours."""
    df = with_destination(requests, servers)
    return df.select("id", "destination", utc_hour(F.col("created")).alias("created_hour"), window_check(df).alias("in_window"))


def allow_list_names(servers: DataFrame) -> DataFrame:
    """Each server's allow-list rendered as comma-joined names in list order (unknown ids skipped)."""
    entries = servers.select(F.col("id").alias("server_id"), F.posexplode("allowed_sources").alias("pos", "src"))
    names = servers.select(F.col("id").alias("src"), F.col("name").alias("src_name"))
    named = entries.join(names, "src", "inner").groupBy("server_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "src_name"))), lambda e: e["src_name"]), ",").alias("names")
    )
    base = servers.filter(F.col("allowed_sources").isNotNull()).select(F.col("id").alias("server_id"))
    return base.join(named, "server_id", "left").select("server_id", F.coalesce("names", F.lit("")).alias("allowed_names"))


def allowed_check() -> Column:
    """NULL for an unknown destination or one with no allow-list; else whether the source is listed."""
    return F.when(F.col("dst_id").isNotNull() & F.col("dst_allowed_sources").isNotNull(), F.array_contains(F.col("dst_allowed_sources"), F.col("source")))


def check_allowed_sources(requests: DataFrame, servers: DataFrame) -> DataFrame:
    """Whether each request's source may send to its destination, with the allow-list as names."""
    df = with_destination(requests, servers)
    names = bounded_broadcast(allow_list_names(servers))
    df = df.join(names, df["dst_id"] == names["server_id"], "left")
    allowed = allowed_check()
    return df.select("id", allowed.alias("allowed"), F.when(allowed.isNotNull(), F.col("allowed_names")).alias("allowed_names"))


def copy_statuses(requests: DataFrame) -> DataFrame:
    """Requests with ``_cc``: their copy-status JSON as a map from server id text to its entry, unchanged."""
    return materialize(requests, _cc=F.try_variant_get(F.try_parse_json("cc_servers_status"), "$", "map<string,variant>"))


def failed_copies_expr() -> Column:
    """cc_servers ids, in list order, whose existing entry has a 4xx/5xx code or an empty status."""

    def failed(server_id: Column) -> Column:
        entry = F.try_element_at(F.col("_cc"), server_id.cast("string"))
        code, status = (F.try_variant_get(entry, f"$.{name}", "string") for name in ("statusCode", "status"))
        return F.coalesce(F.substring(code, 1, 1).isin("4", "5"), F.lit(False)) | F.coalesce(status == "", F.lit(False))

    return F.filter(F.coalesce(F.col("cc_servers"), F.array().cast("array<bigint>")), failed)


def _without_retries(entry: Column) -> Column:
    """A copy's status entry with its retries set to 0 and all else as it was."""
    rest = F.map_filter(F.try_variant_get(entry, "$", "map<string,variant>"), lambda name, _: name != "retries")
    return F.to_variant_object(F.map_concat(rest, F.create_map(F.lit("retries"), F.parse_json(F.lit("0")))))


def copy_status(requests: DataFrame) -> DataFrame:
    """Initial copy-status map, failed copies, and the status after resetting their retries."""
    df = copy_statuses(requests.filter(F.size("cc_servers") > 0))
    blank = F.struct(F.lit("").alias("status"), F.lit("").alias("errors"), F.lit(0).alias("retries"), F.lit("").alias("statusCode"), F.lit("").alias("response"))
    keys = F.array_distinct(F.transform(F.array_compact("cc_servers"), lambda i: i.cast("string")))
    initial = F.to_json(F.map_from_arrays(keys, F.transform(keys, lambda _: blank)))
    df = df.withColumn("failed_copies", failed_copies_expr())
    failed_keys = F.transform("failed_copies", lambda i: i.cast("string"))
    reset = F.transform_values("_cc", lambda k, v: F.when(F.array_contains(failed_keys, k), _without_retries(v)).otherwise(v))
    return df.select("id", initial.alias("initial_status"), "failed_copies", F.coalesce(F.to_json(reset), F.col("cc_servers_status")).alias("reset_status"))


def request_dispatch(requests: DataFrame, servers: DataFrame) -> DataFrame:
    """Whether each routed request may be sent now, with the checks that decide it."""
    df = with_destination(requests, servers)
    df = with_dependency(df, requests)
    df = copy_statuses(df)
    allowed = allowed_check()
    in_window = window_check(df)
    send = (
        (F.col("status") == "ready")
        & F.col("dst_id").isNotNull()
        & ~F.coalesce(F.col("dst_suspended"), F.lit(False))
        & F.coalesce(allowed, F.lit(True))
        & F.coalesce(in_window, F.lit(False))
        & F.coalesce(F.col("dependency_status").isin("", "completed"), F.lit(False))
    )
    return df.select("id", allowed.alias("allowed"), in_window.alias("in_window"), "dependency_status", failed_copies_expr().alias("failed_copies"), F.coalesce(send, F.lit(False)).alias("send"))


def cron_rules(servers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(expanded rules, rejected rules) of the servers' cron expressions."""
    allowed, status = expand_rule(F.col("cron_expression"))
    rules = servers.select(F.col("id").alias("server_id"), "cron_expression", allowed.alias("allowed"), status.alias("status"))
    ok = rules.filter(F.col("status") == "ok")
    rejected = rules.filter(F.col("status") == "unreadable").select("server_id", "cron_expression", F.lit("unreadable field").alias("reason"))
    return ok, rejected


def match_cron_windows(requests: DataFrame, servers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(request, server) pairs whose cron rule matches the request's creation minute; plus rejected rules.

    Each rule is expanded to at most 60 x 24 (minute, hour) keys, so the join
    is an equi-join on a dimension whose size is bounded by the rule count;
    day, month and weekday are then checked against the rule's value lists.
    """
    rules, rejected = cron_rules(servers)
    keys = rules.select(
        "server_id",
        F.explode("allowed.minute").alias("minute"),
        "allowed",
    ).select("server_id", "minute", F.explode("allowed.hour").alias("hour"), "allowed")
    keys = keys.select("server_id", "minute", "hour", F.col("allowed.day").alias("days"), F.col("allowed.month").alias("months"), F.col("allowed.weekday").alias("weekdays"))
    created, day = F.col("created"), utc_date(F.col("created"))
    ts = requests.select("id", utc_minute(created).alias("minute"), utc_hour(created).alias("hour"), F.dayofmonth(day).alias("dom"), F.month(day).alias("mon"), (F.dayofweek(day) - 1).alias("dow"))
    joined = ts.join(bounded_broadcast(keys), ["minute", "hour"])
    dow_ok = F.array_contains("weekdays", F.col("dow")) | ((F.col("dow") == 0) & F.array_contains("weekdays", F.lit(7)))
    hits = joined.filter(F.array_contains("days", F.col("dom")) & F.array_contains("months", F.col("mon")) & dow_ok)
    return hits.select("id", "server_id"), rejected


def route_requests(named: DataFrame, servers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve server names on requests to ids; (routed, rejected).

    ``named`` carries ``source`` and ``destination`` names and ``cc_servers``
    as an array of names. Unknown source or destination rejects the request;
    unknown cc names are dropped, counted and listed as ``dropped_names``. Missing year, week and month
    default to the ISO week-year, ISO week and month of ``created`` (UTC).
    """
    ids = bounded_broadcast(servers.select(F.col("name").alias("_name"), F.col("id").alias("_sid")))
    src = ids.select(F.col("_name").alias("_src_name"), F.col("_sid").alias("_src_id"))
    dst = ids.select(F.col("_name").alias("_dst_name"), F.col("_sid").alias("_dst_id"))
    df = named.join(src, named["source"] == src["_src_name"], "left").join(dst, named["destination"] == dst["_dst_name"], "left")
    reason = F.when(F.col("_src_id").isNull(), F.lit("unknown source")).when(F.col("_dst_id").isNull(), F.lit("unknown destination"))
    df = df.withColumn("reject_reason", reason)
    rejected = df.filter(F.col("reject_reason").isNotNull()).select("id", "source", "destination", "reject_reason")
    ok = df.filter(F.col("reject_reason").isNull())
    # Resolve cc names per element, keeping list order; unknown names drop out.
    cc = ok.select("id", F.posexplode_outer("cc_servers").alias("pos", "cc_name"))
    cc = cc.join(ids, cc["cc_name"] == ids["_name"], "left")
    cc = cc.groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(F.when(F.col("_sid").isNotNull(), F.struct("pos", "_sid")))), lambda e: e["_sid"]).alias("cc_ids"),
        F.transform(F.array_sort(F.collect_list(F.when(F.col("cc_name").isNotNull() & F.col("_sid").isNull(), F.struct("pos", "cc_name")))), lambda e: e["cc_name"]).alias("dropped_names"),
    )
    day = utc_date(F.col("created"))
    routed = ok.join(cc, "id", "left")
    routed = routed.select(
        "id",
        F.col("_src_id").alias("source"),
        F.col("_dst_id").alias("destination"),
        F.coalesce("cc_ids", F.array().cast("array<bigint>")).alias("cc_servers"),
        F.coalesce(F.size("dropped_names"), F.lit(0)).alias("dropped_cc"),
        F.coalesce("dropped_names", F.array().cast("array<string>")).alias("dropped_names"),
        F.coalesce(F.col("year"), F.extract(F.lit("YEAROFWEEK"), day)).cast("int").alias("year"),
        F.coalesce(blank_to_null("week"), F.weekofyear(day).cast("string")).alias("week"),
        F.coalesce(blank_to_null("month"), F.month(day).cast("string")).alias("month"),
    )
    return routed, rejected


def upsert_by_key(existing: DataFrame, incoming: DataFrame, key: str = "name", insert: bool = True) -> DataFrame:
    """Update existing rows matching incoming rows by ``key``, insert the rest; all columns plus ``action``.

    Matched rows take the columns that ``incoming`` has and keep the others,
    id and uid always (action 'updated'); unmatched existing rows stay
    ('unchanged'); new keys get ids from max(id)+1 upward in key order and a
    stable uid ('inserted'), unless the key is the uid. Columns that ``incoming`` lacks are NULL in
    them. Without ``insert`` rows with new keys are left out.
    """
    taken = [c for c in existing.columns if c in incoming.columns and c not in (key, "id", "uid")]
    inc = incoming.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_in_{c}") for c in taken])
    both = existing.join(inc, existing[key] == inc["_key"], "full_outer")
    matched = F.col("_key").isNotNull()
    old = both.filter(F.col("id").isNotNull()).select(
        *[F.when(matched, F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c) if c in taken else F.col(c) for c in existing.columns],
        F.when(matched, F.lit("updated")).otherwise(F.lit("unchanged")).alias("action"),
    )
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top")).first()["top"]
    if not insert:
        return old
    new = both.filter(F.col("id").isNull()).select(F.col("_key").alias(key), *[F.col(f"_in_{c}").alias(c) for c in taken])
    new = with_position(new, [F.col(key)], "_n")
    uid = F.col(key) if key == "uid" else stable_uid(F.col(key), namespace="server")
    new = new.withColumns({"id": (F.lit(top) + F.col("_n")).cast("bigint"), "uid": uid, "action": F.lit("inserted")}).drop("_n")
    return old.unionByName(new, allowMissingColumns=True)
