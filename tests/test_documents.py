"""Contract checks of stored documents, against hand-worked documents."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from reportkit.functions.contracts import AGGREGATE, AGGREGATE_RESPONSE, TRACKER, TRACKER_RESPONSE, contract_errors


def _errors(spark, schema, doc):
    df = spark.createDataFrame([(json.dumps(doc),)], "t string").select(F.parse_json("t").alias("v"))
    return sorted(df.select(contract_errors(F.col("v"), schema).alias("e")).first().e)


def test_aggregate_payload(spark):
    good = {"dataSet": "a", "period": "202401", "orgUnit": "o", "dataValues": [{"dataElement": "d", "period": "202401", "orgUnit": "o", "value": "1"}]}
    assert _errors(spark, AGGREGATE, good) == []
    bad = {"period": "2024Q1", "completeDate": "2024-02-30", "extra": 1, "dataValues": [{"dataElement": "d", "period": "202401", "value": 5}, {}]}
    assert _errors(spark, AGGREGATE, bad) == [
        "$.completeDate: format",
        "$.dataValues[0].value: type",
        "$.dataValues[0]: required orgUnit",
        "$.dataValues[1]: required dataElement",
        "$.dataValues[1]: required orgUnit",
        "$.dataValues[1]: required period",
        "$.dataValues[1]: required value",
        "$.period: pattern",
        "$: additionalProperties extra",
    ]
    assert _errors(spark, AGGREGATE, {"dataValues": []}) == ["$.dataValues: minItems"]


def test_replies(spark):
    ok = {"status": "WARNING", "importCount": {"imported": 1, "updated": 0, "ignored": 1, "deleted": 0}, "conflicts": [{"object": "x", "value": "y"}]}
    assert _errors(spark, AGGREGATE_RESPONSE, ok) == []
    bad = {"status": "FINE", "importCount": {"imported": -1, "updated": 1.5, "ignored": 0}, "conflicts": [{"object": "x"}]}
    assert _errors(spark, AGGREGATE_RESPONSE, bad) == [
        "$.conflicts[0]: required value",
        "$.importCount.imported: minimum",
        "$.importCount.updated: type",
        "$.importCount: required deleted",
        "$.status: enum",
    ]
    assert _errors(spark, TRACKER_RESPONSE, {"status": "OK", "responseType": "ImportReport", "stats": {"created": 1, "updated": 0, "deleted": 0, "ignored": 0}}) == []


def test_tracker_payload_events_use_the_shared_definition(spark):
    doc = {"events": [{"event": "e", "program": "p", "programStage": "s", "orgUnit": "o", "eventDate": "2024-01-01", "status": "DONE"}],
           "relationships": [{"relationshipType": "r", "from": {}, "to": {"event": "e"}}]}
    assert _errors(spark, TRACKER, doc) == ["$.events[0].status: enum", "$.relationships[0].from: minProperties"]
