"""Stored documents checked against the destination's contracts.

Documents: outbound aggregate payloads and import replies recorded on the
ledger, and the tracker payloads built from projects. Each is parsed once
and checked by the contract's column expression; one row per document with
every error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportkit.functions.columns import materialize
from reportkit.functions.contracts import CONTRACTS, contract_errors
from reportkit.functions.uids import stable_uid
from reportkit.operators import ledger as L
from reportkit.sources.submissions import json_kind

DOCUMENT_COLUMNS = ["document_source", "document_id", "contract", "valid", "errors"]


def ledger_documents(delivery_log: DataFrame) -> DataFrame:
    """(document_source, document_id, contract, doc) of ledger payloads and import replies."""
    events = L.distinct_events(delivery_log)
    outbound = L.with_json(events.filter(F.col("outbound_payload").isNotNull()).select("event_id", "outbound_payload"), "outbound_payload", "doc")
    outbound = outbound.filter(F.col("doc").isNotNull()).select(
        F.lit("ledger_outbound").alias("document_source"), F.col("event_id").cast("string").alias("document_id"), F.lit("aggregate").alias("contract"), "doc"
    )
    replies = L.with_json(events.filter((F.col("event") == "update") & F.col("response").isNotNull()).select("event_id", "response"), "response", "reply")
    reply = F.col("reply")
    inner = F.try_variant_get(reply, "$.response", "variant")
    # Tracker replies carry import stats; aggregate replies carry an import count, at the top or
    # inside a wrapper's 'response'. Anything else (job references, HTML) is not an import reply.
    is_tracker = F.try_variant_get(reply, "$.stats", "variant").isNotNull()
    summary = F.when(F.try_variant_get(inner, "$.importCount", "variant").isNotNull(), inner).when(F.try_variant_get(reply, "$.importCount", "variant").isNotNull(), reply)
    kinds = replies.filter(json_kind(reply) == "object").select(
        "event_id",
        F.when(is_tracker, F.lit("tracker_response")).when(summary.isNotNull(), F.lit("aggregate_response")).alias("contract"),
        F.when(is_tracker, reply).otherwise(summary).alias("doc"),
    )
    replies = kinds.filter(F.col("contract").isNotNull()).select(
        F.lit("ledger_response").alias("document_source"), F.col("event_id").cast("string").alias("document_id"), "contract", "doc"
    )
    return outbound.unionByName(replies)


def tracker_document() -> Column:
    """Import document of a built tracker payload, as JSON text: the entity, its enrollment and its events.

    Ids are derived from the project, so a repeated import meets the same records.
    """
    entity = F.coalesce(F.col("tracked_entity"), stable_uid(F.col("project_id"), namespace="entity"))
    enrollment = stable_uid(F.col("project_id"), namespace="enrollment")
    day = F.date_format("enrolled_at", "yyyy-MM-dd")
    event = lambda e: F.struct(
        stable_uid(F.col("project_id"), e["programStage"], namespace="event").alias("event"),
        F.col("program"),
        e["programStage"].alias("programStage"),
        F.col("org_unit").alias("orgUnit"),
        entity.alias("trackedEntity"),
        enrollment.alias("enrollment"),
        day.alias("eventDate"),
        F.lit("ACTIVE").alias("status"),
        e["dataValues"].alias("dataValues"),
    )
    enrolled = F.struct(
        enrollment.alias("enrollment"),
        entity.alias("trackedEntity"),
        F.col("org_unit").alias("orgUnit"),
        F.col("program"),
        day.alias("enrollmentDate"),
        F.col("enrollment_status").alias("status"),
    )
    return F.to_json(F.struct(F.array(_entity(entity)).alias("trackedEntities"), F.array(enrolled).alias("enrollments"), F.transform("events", event).alias("events")))


def attribute_document() -> Column:
    """Import document that updates the attributes of an entity the destination holds, as JSON text."""
    return F.to_json(F.struct(F.array(_entity(F.col("tracked_entity"))).alias("trackedEntities")))


def _entity(uid: Column) -> Column:
    return F.struct(uid.alias("trackedEntity"), F.col("tracked_entity_type").alias("trackedEntityType"), F.col("org_unit").alias("orgUnit"), F.col("attributes"))


def tracker_documents(payloads: DataFrame) -> DataFrame:
    """(document_source, document_id, contract, doc) of built tracker payloads."""
    new = payloads.withColumn("tracked_entity", F.lit(None).cast("string"))
    docs = materialize(new.select("project_id", tracker_document().alias("_text")), doc=F.parse_json("_text"))
    return docs.select(F.lit("tracker_payload").alias("document_source"), F.col("project_id").cast("string").alias("document_id"), F.lit("tracker").alias("contract"), "doc")


def check_documents(documents: DataFrame) -> DataFrame:
    """Each document with its contract errors (sorted) and a validity flag."""
    errors = F.lit(None).cast("array<string>")
    for name, schema in CONTRACTS.items():
        errors = F.when(F.col("contract") == name, contract_errors(F.col("doc"), schema)).otherwise(errors)
    checked = materialize(documents, errors=F.array_sort(errors))
    return checked.select("document_source", "document_id", "contract", (F.size("errors") == 0).alias("valid"), "errors")
