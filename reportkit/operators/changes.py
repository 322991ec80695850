"""Document changes: JSON patch generation and application, and snapshot diffs."""

from __future__ import annotations

import copy
import json
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportkit.functions.columns import materialize

# Ship this module's Python functions to executors by value, so Python
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Org-unit fields never sent to the destination as patch operations.
INTERNAL_FIELDS = ["extras", "uid", "mflid", "mflparent", "id", "groups"]
JSON_FIELDS = ["geometry", "extras", "attributevalues"]


def unit_documents(org_units: DataFrame) -> DataFrame:
    """(id, doc) where doc is the row as a JSON object, JSON-text columns parsed."""
    fields = [F.try_parse_json(F.col(c)).alias(c) if c in JSON_FIELDS else F.col(c) for c in org_units.columns]
    return org_units.select("id", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("doc"))


def build_patches(org_units: DataFrame) -> DataFrame:
    """One 'add' operation per sendable field of each unit, with the value as JSON text."""
    docs = materialize(unit_documents(org_units), _m=F.try_variant_get(F.parse_json(F.col("doc")), "$", "map<string,variant>"))
    ops = docs.select("id", F.explode("_m").alias("key", "v")).filter(~F.col("key").isin(INTERNAL_FIELDS))
    geometry_ok = F.coalesce(F.try_variant_get(F.col("v"), "$.type", "string"), F.lit("")) != ""
    ops = ops.filter((F.col("key") != "geometry") | geometry_ok)
    return ops.select("id", F.concat(F.lit("/"), F.col("key")).alias("path"), F.lit("add").alias("op"), F.to_json("v").alias("value"))


def _pointer(path: str) -> list[str]:
    if path == "":
        return []
    if not path.startswith("/"):
        raise ValueError(f"bad pointer {path!r}")
    return [p.replace("~1", "/").replace("~0", "~") for p in path[1:].split("/")]


def _index(part: str) -> int:
    """An array index: digits without a leading zero. Python alone would take '-1' for the last element."""
    if not re.fullmatch("0|[1-9][0-9]*", part):
        raise ValueError(f"bad array index {part!r}")
    return int(part)


def _step(node, part: str):
    return node[_index(part)] if isinstance(node, list) else node[part]


def _parent(doc, parts):
    for part in parts[:-1]:
        doc = _step(doc, part)
    return doc


def apply_patch(doc, ops: list[dict]):
    """Apply RFC 6902 operations (add, remove, replace, move, copy, test); raise on any failure."""
    doc = copy.deepcopy(doc)
    for op in ops:
        kind, parts = op["op"], _pointer(op["path"])
        if kind == "test":
            if not _same(_get(doc, parts), op["value"]):
                raise ValueError("test failed")
            continue
        if kind in ("move", "copy"):
            value = copy.deepcopy(_get(doc, _pointer(op["from"])))
            if kind == "move":
                doc = _remove(doc, _pointer(op["from"]))
            doc = _add(doc, parts, value)
        elif kind == "add":
            doc = _add(doc, parts, op["value"])
        elif kind == "remove":
            doc = _remove(doc, parts)
        elif kind == "replace":
            _get(doc, parts)
            doc = _add(_remove(doc, parts) if parts else doc, parts, op["value"])
        else:
            raise ValueError(f"unknown op {kind!r}")
    return doc


def _same(a, b) -> bool:
    """Equality of JSON values; Python alone would take true for 1."""
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_same, a, b))
    return isinstance(a, bool) == isinstance(b, bool) and a == b


def _get(doc, parts):
    for part in parts:
        doc = _step(doc, part)
    return doc


def _add(doc, parts, value):
    if not parts:
        return value
    parent = _parent(doc, parts)
    key = parts[-1]
    if isinstance(parent, list):
        idx = len(parent) if key == "-" else _index(key)
        if idx > len(parent):
            raise IndexError(key)
        parent.insert(idx, value)
    elif isinstance(parent, dict):
        parent[key] = value
    else:
        raise TypeError("parent is not a container")
    return doc


def _remove(doc, parts):
    if not parts:
        raise ValueError("cannot remove the whole document")
    parent = _parent(doc, parts)
    key = parts[-1]
    if isinstance(parent, list):
        del parent[_index(key)]
    else:
        del parent[key]
    return doc


def _apply_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out_docs, applied, errors = [], [], []
        for doc, ops in zip(pdf["doc"], pdf["ops"]):
            try:
                ops_list = [] if ops is None else [json.loads(o) for o in ops]
                new = apply_patch(json.loads(doc), ops_list)
                out_docs.append(json.dumps(new, sort_keys=True))
                applied.append(True)
                errors.append(None)
            except Exception as exc:  # any failing operation leaves the document unchanged
                out_docs.append(doc)
                applied.append(False)
                errors.append(f"{type(exc).__name__}: {exc}")
        yield pd.DataFrame({"id": pdf["id"], "document": out_docs, "applied": applied, "error": errors})


def apply_patches(documents: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply each document's patch operations in ``seq`` order; all or nothing per document.

    ``documents``: (id, doc JSON text). ``patches``: (id, seq, op, path,
    value JSON text, optional from). Operations are grouped per document (a
    document's own patch list), joined to it, and applied in Arrow batches.
    """
    frm = F.col("from") if "from" in patches.columns else F.lit(None).cast("string")
    op_json = F.to_json(
        F.struct(F.col("op"), F.col("path"), F.try_parse_json(F.col("value")).alias("value"), frm.alias("from")),
        {"ignoreNullFields": "false"},
    )
    grouped = patches.groupBy("id").agg(F.transform(F.array_sort(F.collect_list(F.struct("seq", op_json.alias("o")))), lambda e: e["o"]).alias("ops"))
    joined = documents.join(grouped, "id", "left")
    return joined.mapInPandas(_apply_batches, "id bigint, document string, applied boolean, error string")


def diff_snapshots(projects: DataFrame) -> DataFrame:
    """Top-level investment statistics added, changed or removed between consecutive fetches."""
    rows = projects.dropDuplicates(["id", "fetched_at"]).select(
        F.col("id").alias("project_id"), "fetched_at", F.col("current_project_detail.investment_stats").alias("stats")
    )
    rows = materialize(rows, m=F.try_variant_get(F.try_parse_json(F.col("stats")), "$", "map<string,variant>"))
    w = Window.partitionBy("project_id").orderBy("fetched_at")
    paired = rows.withColumn("prev", F.lag("m").over(w)).withColumn("has_prev", F.row_number().over(w) > 1).filter("has_prev")
    old = F.coalesce(F.col("prev"), F.create_map().cast("map<string,variant>"))
    new = F.coalesce(F.col("m"), F.create_map().cast("map<string,variant>"))
    keys = paired.select("project_id", "fetched_at", old.alias("old"), new.alias("new"), F.explode(F.array_union(F.map_keys(old), F.map_keys(new))).alias("key"))
    ov = F.to_json(F.try_element_at(F.col("old"), F.col("key")))
    nv = F.to_json(F.try_element_at(F.col("new"), F.col("key")))
    change = F.when(ov.isNull(), F.lit("added")).when(nv.isNull(), F.lit("removed")).when(ov != nv, F.lit("changed"))
    return keys.select("project_id", "fetched_at", "key", change.alias("change"), ov.alias("old_value"), nv.alias("new_value")).filter(F.col("change").isNotNull())
