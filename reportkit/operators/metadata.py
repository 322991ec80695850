"""Metadata of the organisation tree as the JSON documents that the destination takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Folder of each kind of definition beside the exported units.
KINDS = {"level": "organisationUnitLevels", "group": "organisationUnitGroups", "attribute": "attributes"}


def metadata_documents(definitions: DataFrame) -> DataFrame:
    """``kind``, ``id`` and ``document`` of every level, group and attribute definition.

    Which fields a document has depends on its kind, and blank codes and value types are left out. Fields
    that are NULL don't appear in the text, so one struct of conditional fields covers all kinds.
    """

    def of(kind: str, value: Column, when: Column | None = None) -> Column:
        fits = F.col("kind") == kind
        return F.when(fits if when is None else fits & when, value)

    fields = {
        "id": F.col("uid"),
        "name": F.col("name"),
        "code": F.nullif("code", F.lit("")),
        "level": of("level", F.col("level")),
        "shortName": F.when(F.col("kind").isin("group", "attribute"), F.col("shortname")),
        "valueType": of("attribute", F.nullif("valuetype", F.lit(""))),
        "mandatory": of("attribute", F.col("mandatory")),
        "unique": of("attribute", F.col("isunique")),
        "organisationUnitAttribute": of("attribute", F.lit(True), F.col("organisationunitattribute")),
    }
    document = F.to_json(F.struct(*[value.alias(name) for name, value in fields.items()]))
    return definitions.filter(F.col("kind").isin(*KINDS)).select("kind", F.col("uid").alias("id"), document.alias("document"))
