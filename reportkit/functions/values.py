"""Rendering of amounts and JSON values as the destination's value strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _strip_zeros(s: Column) -> Column:
    """Drop trailing fractional zeros and a dangling point from a plain decimal string."""
    return F.when(s.contains("."), F.regexp_replace(s, r"\.?0+$", "")).otherwise(s)


def round_amount(col: Column | str) -> Column:
    """Amount rounded half to even to an integer, as digits; never '-0'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, 0).cast("decimal(38,0)").cast("string")


def render_variant(v: Column) -> tuple[Column, Column]:
    """JSON type name and value string of a variant holding a parsed JSON value.

    Strings pass unchanged; numbers print as plain decimals without exponent or
    trailing zeros (12.0 -> '12', 1e6 -> '1000000'); booleans as 'true' or
    'false'; null, objects and arrays as ''.
    """
    schema = F.schema_of_variant(v)
    json_type = (
        F.when(F.is_variant_null(v), F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )
    number_text = F.to_json(v)
    exact = F.try_variant_get(v, "$", "decimal(38,18)")
    number = F.when(
        number_text.rlike("[eE]"),
        F.coalesce(
            _strip_zeros(exact.cast("string")),
            _strip_zeros(F.try_variant_get(v, "$", "decimal(38,0)").cast("string")),
            number_text,
        ),
    ).otherwise(_strip_zeros(number_text))
    # Told by the schema again: asking for the type name would work it out anew in every branch.
    value = (
        F.when(F.is_variant_null(v), F.lit(""))
        .when(schema == "STRING", F.try_variant_get(v, "$", "string"))
        .when(schema == "BOOLEAN", number_text)
        .when(schema.rlike("^(OBJECT|ARRAY)"), F.lit(""))
        .otherwise(number)
    )
    return json_type, value


def _strip_zeros_sql(s: str) -> str:
    return f"CASE WHEN {s} LIKE '%.%' THEN regexp_replace({s}, '\\\\.?0+$', '') ELSE {s} END"


def json_kind_sql(x: str) -> str:
    """SQL text of the JSON type name of variant expression ``x`` (NULL when absent)."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN is_variant_null({x}) THEN 'null' "
        f"WHEN try_variant_get({x}, '$', 'map<string,variant>') IS NOT NULL THEN 'object' "
        f"WHEN try_variant_get({x}, '$', 'array<variant>') IS NOT NULL THEN 'array' "
        f"WHEN schema_of_variant({x}) = 'STRING' THEN 'string' WHEN schema_of_variant({x}) = 'BOOLEAN' THEN 'boolean' ELSE 'number' END"
    )


def render_text_sql(x: str) -> str:
    """SQL text rendering variant ``x`` as a value string.

    Strings unchanged; numbers as plain decimals without exponent or trailing
    zeros; booleans 'true'/'false'; JSON null as ''; objects and arrays as
    their JSON text. Built as one SQL expression so large rule sets compile
    into compact plans.
    """
    exact = _strip_zeros_sql(f"cast(try_variant_get({x}, '$', 'decimal(38,18)') AS string)")
    whole = _strip_zeros_sql(f"cast(try_variant_get({x}, '$', 'decimal(38,0)') AS string)")
    number = f"CASE WHEN to_json({x}) RLIKE '[eE]' THEN coalesce({exact}, {whole}, to_json({x})) ELSE {_strip_zeros_sql(f'to_json({x})')} END"
    kind = json_kind_sql(x)
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN ({kind}) = 'null' THEN '' WHEN ({kind}) IN ('object', 'array') THEN to_json({x}) "
        f"WHEN ({kind}) = 'string' THEN try_variant_get({x}, '$', 'string') WHEN ({kind}) = 'boolean' THEN to_json({x}) ELSE {number} END"
    )
