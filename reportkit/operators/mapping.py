"""Recoding through mapping tables.

A mapping row recodes a source code into a destination identifier: an org
unit (``what = 'ou'``, ``dest_orgunit``) or a data element (``what = 'de'``,
``dataelement`` plus an optional category option combo). Mappings are scoped by
``source_name`` and ``instance_name``. When several rows share a code, one wins
by id: the highest for report keys, the lowest for budget codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportkit.functions.text import norm_code
from reportkit.operators.joins import bounded_broadcast


class DuplicateMappingError(ValueError):
    """Raised when element codes collide after trimming and lower-casing."""


def scoped(mappings: DataFrame, what: str | None = None, source: str | None = None, instance: str | None = None) -> DataFrame:
    """Mappings restricted to a kind and scope; ``None`` leaves that filter unset."""
    cond = F.lit(True)
    if what is not None:
        cond = cond & (F.col("what") == what)
    if source is not None:
        cond = cond & (F.col("source_name") == source)
    if instance is not None:
        cond = cond & (F.col("instance_name") == instance)
    return mappings.filter(cond)


def winners(mappings: DataFrame, key: str, fields: list[str], pick: str = "min") -> DataFrame:
    """One row per ``key`` value: the mapping with the lowest (``min``) or highest (``max``) id.

    Returns ``key`` plus ``mapping_id`` and the requested ``fields``. The
    aggregation runs on the (small) mapping table before any fact join.
    """
    chooser = F.min_by if pick == "min" else F.max_by
    payload = F.struct(*[F.col(f) for f in ["id", *fields]])
    agg = mappings.filter(F.col(key).isNotNull()).groupBy(key).agg(chooser(payload, F.col("id")).alias("w"))
    return agg.select(F.col(key), F.col("w.id").alias("mapping_id"), *[F.col(f"w.{f}").alias(f) for f in fields])


def org_unit_lookup(mappings: DataFrame, instance: str = "planning-hub", source: str | None = None) -> DataFrame:
    """code -> (mapping_id, org_unit) over ``what = 'ou'`` in an instance, lowest id winning."""
    m = scoped(mappings, what="ou", instance=instance, source=source)
    return winners(m, "code", ["dest_orgunit"], "min").withColumnRenamed("dest_orgunit", "org_unit")


def element_lookup(mappings: DataFrame, instance: str = "planning-hub") -> DataFrame:
    """code -> (mapping_id, data_element) over ``what = 'de'`` in an instance, lowest id winning."""
    m = scoped(mappings, what="de", instance=instance)
    return winners(m, "code", ["dataelement"], "min").withColumnRenamed("dataelement", "data_element")


def report_code_lookup(mappings: DataFrame, source: str = "default", instance: str = "default", key: str = "code") -> DataFrame:
    """code -> (mapping_id, data_element, category_option_combo) in a report scope, highest id winning.

    ``what`` and ``dataset`` are not consulted: any mapping in the scope recodes
    a report key whose text equals its code exactly. ``key`` names the column that report keys are
    compared with: ``code``, or ``dataelement`` where reports name elements by the destination's
    uids, or ``name``. The result calls it ``code`` in any case.
    """
    m = scoped(mappings, source=source, instance=instance).withColumn("code", F.col(key))
    return winners(m, "code", ["dataelement", "category_option_combo"], "max").withColumnRenamed("dataelement", "data_element")


def resolve_codes(codes: DataFrame, code_col: str, lookup: DataFrame) -> DataFrame:
    """Left-join distinct codes to a lookup keyed by ``code``; misses keep NULLs."""
    lk = bounded_broadcast(lookup)
    return codes.join(lk, codes[code_col] == lk["code"], "left").drop(lk["code"])


def find_duplicate_mappings(mappings: DataFrame) -> DataFrame:
    """Element codes that collide after trimming and lower-casing within a source.

    One row per (source_name, normalized_code) held by two or more ``de``
    mappings, with their ids ascending and codes as written, sorted.
    """
    de = scoped(mappings, what="de").withColumn("normalized_code", norm_code("code"))
    return (
        de.groupBy("source_name", "normalized_code")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"), F.sort_array(F.collect_list("code")).alias("codes"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select("source_name", "normalized_code", "ids", "codes")
    )


def normalized_element_lookup(mappings: DataFrame, source: str = "indicator-feed") -> DataFrame:
    """lower(trim(code)) -> (mapping_id, data_element) over ``de`` mappings of one source.

    Raises :class:`DuplicateMappingError` when two mappings share a key: the
    lookup would be ambiguous, so loading it fails as a whole.
    """
    m = scoped(mappings, what="de", source=source).withColumn("key", norm_code("code"))
    clashes = find_duplicate_mappings(scoped(mappings, what="de", source=source))
    if clashes.limit(1).count() > 0:
        sample = [r["normalized_code"] for r in clashes.limit(5).collect()]
        raise DuplicateMappingError(f"element codes collide after trim and lower-casing in {source}: {sample}")
    return m.select("key", F.col("id").alias("mapping_id"), F.col("dataelement").alias("data_element"))


# Measures each sync flow resolves to a disaggregation, by family.
OUTTURN_MEASURES = ["approved", "revised", "release", "expenditure"]
INDICATOR_MEASURES = ["indicator_actual", "indicator_target_y1", "reason_for_variance"]


def attach_combos(combos: DataFrame) -> DataFrame:
    """Each budget and indicator measure with its disaggregation and fallbacks.

    A measure uses the combos row with its key when that row's uid is not
    blank. Otherwise outturn measures fall back to the uid of key 'default'
    with '' option and combo, and indicator measures get '' for all three.
    """
    spark = combos.sparkSession
    # Outturn measures fall back to the 'default' combo; indicator measures have no fallback key.
    measures = spark.createDataFrame(
        [("outturn", m, "default") for m in OUTTURN_MEASURES] + [("indicator", m, None) for m in INDICATOR_MEASURES],
        "family string, measure string, fallback_key string",
    )
    # Only the keys this flow uses are read, so both broadcast sides hold at most a few rows.
    wanted = combos.filter(F.col("key").isin(*OUTTURN_MEASURES, *INDICATOR_MEASURES, "default"))
    usable = wanted.filter(F.coalesce(F.col("uid"), F.lit("")) != "").select(
        F.col("key").alias("measure"), F.col("uid").alias("c_uid"), F.col("option").alias("c_option"), F.col("combo").alias("c_combo")
    )
    default_uid = wanted.filter(F.col("key") == "default").select(F.col("key").alias("fallback_key"), F.col("uid").alias("d_uid"))
    joined = measures.join(F.broadcast(usable), "measure", "left").join(F.broadcast(default_uid), "fallback_key", "left")
    fallback_uid = F.when(F.col("family") == "outturn", F.coalesce(F.col("d_uid"), F.lit(""))).otherwise(F.lit(""))
    hit = F.col("c_uid").isNotNull()
    return joined.select(
        "family",
        "measure",
        F.when(hit, F.col("c_uid")).otherwise(fallback_uid).alias("uid"),
        F.when(hit, F.col("c_option")).otherwise(F.lit("")).alias("option"),
        F.when(hit, F.col("c_combo")).otherwise(F.lit("")).alias("combo"),
    )
