"""Document contracts of the destination, checked as Spark column expressions.

The four contracts below restate the destination's published JSON contracts
for an aggregate data value set, a tracker import payload, and the replies
to both, using only the keywords they need: type, required, enum, pattern,
format (date, date-time), minimum, minItems, minProperties,
additionalProperties (false), items and local definitions. A contract is
turned into one column expression per document kind when the plan is built;
every document is then checked by Spark, with all of its errors listed as
``<path>: <keyword>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportkit.sources.submissions import json_kind

S = {"type": "string"}
B = {"type": "boolean"}
COUNT = {"type": "integer", "minimum": 0}
CONFLICT = {"type": "object", "required": ["object", "value"], "properties": {"object": S, "value": S}}

# Aggregate data value set payload.
AGGREGATE = {
    "type": "object",
    "required": ["dataValues"],
    "additionalProperties": False,
    "properties": {
        "dataSet": S,
        "completeDate": {"type": "string", "format": "date"},
        "period": {"type": "string", "pattern": "^[0-9]{6,8}$"},
        "orgUnit": S,
        "attributeOptionCombo": S,
        "dataValues": {
            "type": "array",
            "minItems": 1,
            "items": {
                "type": "object",
                "required": ["dataElement", "period", "orgUnit", "value"],
                "properties": {
                    "dataElement": S,
                    "categoryOptionCombo": S,
                    "attributeOptionCombo": S,
                    "period": {"type": "string", "pattern": "^[0-9]{6,8}$"},
                    "orgUnit": S,
                    "value": S,
                    "comment": S,
                    "storedBy": S,
                    "created": {"type": "string", "format": "date-time"},
                    "lastUpdated": {"type": "string", "format": "date-time"},
                },
            },
        },
    },
}

# Reply to an aggregate import.
AGGREGATE_RESPONSE = {
    "type": "object",
    "required": ["status", "importCount"],
    "additionalProperties": False,
    "properties": {
        "status": {"type": "string", "enum": ["SUCCESS", "WARNING", "ERROR"]},
        "description": S,
        "importCount": {
            "type": "object",
            "required": ["imported", "updated", "ignored", "deleted"],
            "properties": {"imported": COUNT, "updated": COUNT, "ignored": COUNT, "deleted": COUNT},
        },
        "conflicts": {"type": "array", "items": CONFLICT},
        "httpStatus": S,
        "httpStatusCode": {"type": "integer"},
        "responseType": S,
    },
}

_EVENT = {
    "type": "object",
    "required": ["event", "program", "programStage", "orgUnit", "eventDate"],
    "properties": {
        "event": S,
        "program": S,
        "programStage": S,
        "orgUnit": S,
        "trackedEntity": S,
        "enrollment": S,
        "status": {"type": "string", "enum": ["ACTIVE", "COMPLETED", "SCHEDULE", "VISITED", "OVERDUE", "SKIPPED"]},
        "eventDate": {"type": "string", "format": "date"},
        "dueDate": {"type": "string", "format": "date"},
        "deleted": B,
        "dataValues": {"type": "array", "items": {"type": "object", "required": ["dataElement", "value"], "properties": {"dataElement": S, "value": S}}},
        "notes": {"type": "array", "items": {"type": "object", "properties": {"note": S, "storedBy": S}}},
    },
}
_ENDPOINT = {"type": "object", "properties": {"trackedEntity": S, "enrollment": S, "event": S}, "minProperties": 1}

# Tracker import payload.
TRACKER = {
    "type": "object",
    "additionalProperties": False,
    "definitions": {"event": _EVENT},
    "properties": {
        "importStrategy": {"type": "string", "enum": ["CREATE", "UPDATE", "CREATE_AND_UPDATE", "DELETE"]},
        "atomicMode": {"type": "string", "enum": ["ALL", "OBJECT"]},
        "flushMode": {"type": "string", "enum": ["AUTO", "OBJECT"]},
        "validationMode": {"type": "string", "enum": ["FULL", "SKIP"]},
        "dryRun": B,
        "skipTextValidation": B,
        "trackedEntities": {
            "type": "array",
            "items": {
                "type": "object",
                "required": ["trackedEntity", "orgUnit", "trackedEntityType"],
                "properties": {
                    "trackedEntity": S,
                    "trackedEntityType": S,
                    "orgUnit": S,
                    "inactive": B,
                    "deleted": B,
                    "attributes": {"type": "array", "items": {"type": "object", "required": ["attribute", "value"], "properties": {"attribute": S, "value": S}}},
                },
            },
        },
        "enrollments": {
            "type": "array",
            "items": {
                "type": "object",
                "required": ["enrollment", "trackedEntity", "orgUnit", "program", "enrollmentDate"],
                "properties": {
                    "enrollment": S,
                    "trackedEntity": S,
                    "orgUnit": S,
                    "program": S,
                    "enrollmentDate": {"type": "string", "format": "date"},
                    "incidentDate": {"type": "string", "format": "date"},
                    "status": {"type": "string", "enum": ["ACTIVE", "COMPLETED", "CANCELLED"]},
                    "deleted": B,
                    "events": {"type": "array", "items": {"$ref": "#/definitions/event"}},
                },
            },
        },
        "events": {"type": "array", "items": {"$ref": "#/definitions/event"}},
        "relationships": {
            "type": "array",
            "items": {"type": "object", "required": ["relationshipType", "from", "to"], "properties": {"relationship": S, "relationshipType": S, "deleted": B, "from": _ENDPOINT, "to": _ENDPOINT}},
        },
    },
}

_SUMMARY = {
    "type": "object",
    "properties": {
        "status": {"type": "string", "enum": ["SUCCESS", "WARNING", "ERROR"]},
        "imported": {"type": "integer"},
        "updated": {"type": "integer"},
        "deleted": {"type": "integer"},
        "ignored": {"type": "integer"},
        "importSummaries": {
            "type": "array",
            "items": {
                "type": "object",
                "required": ["status", "reference"],
                "properties": {"status": {"type": "string", "enum": ["SUCCESS", "ERROR", "WARNING"]}, "reference": S, "conflicts": {"type": "array", "items": CONFLICT}},
            },
        },
    },
}

# Reply to a tracker import.
TRACKER_RESPONSE = {
    "type": "object",
    "required": ["status", "responseType", "stats"],
    "properties": {
        "status": {"type": "string", "enum": ["OK", "WARNING", "ERROR"]},
        "message": S,
        "responseType": {"type": "string", "enum": ["ImportReport"]},
        "stats": {"type": "object", "required": ["created", "updated", "deleted", "ignored"], "properties": {"created": COUNT, "updated": COUNT, "deleted": COUNT, "ignored": COUNT}},
        "trackerImportSummaries": {"type": "object", "properties": {k: _SUMMARY for k in ("trackedEntities", "enrollments", "events", "relationships")}},
        "conflicts": {"type": "array", "items": CONFLICT},
        "imported": B,
    },
}

CONTRACTS = {"aggregate": AGGREGATE, "aggregate_response": AGGREGATE_RESPONSE, "tracker": TRACKER, "tracker_response": TRACKER_RESPONSE}

_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ]([01][0-9]|2[0-3]):[0-5][0-9]:([0-5][0-9]|60)(\.[0-9]+)?([Zz]|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z"


def _empty() -> Column:
    return F.array().cast("array<string>")


def _msg(path: Column, keyword: str) -> Column:
    return F.concat(path, F.lit(f": {keyword}"))


def _type_ok(kind: Column, v: Column, expected: str) -> Column:
    if expected == "integer":
        return (kind == "number") & F.regexp_like(F.to_json(v), F.lit(r"^-?[0-9]+\z"))
    return kind == expected


def contract_errors(v: Column, schema: dict, path: Column | None = None, defs: dict | None = None) -> Column:
    """Errors of variant ``v`` against ``schema`` as array<string>; empty when it conforms."""
    path = path if path is not None else F.lit("$")
    defs = defs if defs is not None else schema.get("definitions", {})
    if "$ref" in schema:
        return contract_errors(v, defs[schema["$ref"].rsplit("/", 1)[-1]], path, defs)
    kind = json_kind(v)
    text = F.try_variant_get(v, "$", "string")
    singles: list[Column] = []
    groups: list[Column] = []
    if "type" in schema:
        singles.append(F.when(v.isNotNull() & ~_type_ok(kind, v, schema["type"]), _msg(path, "type")))
    if "enum" in schema:
        singles.append(F.when((kind == "string") & ~text.isin(*schema["enum"]), _msg(path, "enum")))
    if "pattern" in schema:
        singles.append(F.when((kind == "string") & ~F.regexp_like(text, F.lit(schema["pattern"])), _msg(path, "pattern")))
    if schema.get("format") == "date":
        singles.append(F.when((kind == "string") & ~(F.regexp_like(text, F.lit(_DATE)) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()), _msg(path, "format")))
    if schema.get("format") == "date-time":
        singles.append(F.when((kind == "string") & ~(F.regexp_like(text, F.lit(_DATE_TIME)) & F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()), _msg(path, "format")))
    if "minimum" in schema:
        num = F.try_variant_get(v, "$", "double")
        singles.append(F.when((kind == "number") & (num < schema["minimum"]), _msg(path, "minimum")))
    obj = F.try_variant_get(v, "$", "map<string,variant>")
    arr = F.try_variant_get(v, "$", "array<variant>")
    if "minItems" in schema:
        singles.append(F.when(arr.isNotNull() & (F.size(arr) < schema["minItems"]), _msg(path, "minItems")))
    if "minProperties" in schema:
        singles.append(F.when(obj.isNotNull() & (F.size(obj) < schema["minProperties"]), _msg(path, "minProperties")))
    for name in schema.get("required", []):
        singles.append(F.when(obj.isNotNull() & F.try_variant_get(v, f"$['{name}']", "variant").isNull(), _msg(path, f"required {name}")))
    props = schema.get("properties", {})
    if schema.get("additionalProperties") is False:
        extra = F.filter(F.map_keys(obj), lambda k: ~k.isin(*props.keys()))
        groups.append(F.coalesce(F.transform(extra, lambda k: F.concat(path, F.lit(": additionalProperties "), k)), _empty()))
    for name, sub in props.items():
        member = F.try_variant_get(v, f"$['{name}']", "variant")
        groups.append(contract_errors(member, sub, F.concat(path, F.lit(f".{name}")), defs))
    if "items" in schema:
        per_item = F.transform(arr, lambda e, i: contract_errors(e, schema["items"], F.concat(path, F.lit("["), i.cast("string"), F.lit("]")), defs))
        groups.append(F.coalesce(F.flatten(per_item), _empty()))
    own = F.array_compact(F.array(*singles)) if singles else _empty()
    return F.concat(own, *groups) if groups else own
