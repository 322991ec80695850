"""Organisation-unit jobs over a folder of hub tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.operators import changes as C
from reportkit.operators import geo as G
from reportkit.operators import metadata as MD
from reportkit.operators import orgunits as O
from reportkit.sources.tables import read_table, saved


def org_unit_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row with whether it loads and the first constraint it breaks."""
    return O.load_check(read_table(spark, base_dir, "org_units")).select("id", "uid", "loaded", "reason")


ORG_UNIT_LOAD_SQL = """
WITH ids AS (SELECT DISTINCT id FROM org_units),
f AS (SELECT o.*, min(id) OVER (PARTITION BY uid) AS fu, min(id) OVER (PARTITION BY path) AS fp,
        min(id) OVER (PARTITION BY code) AS fc FROM org_units o),
r AS (SELECT f.id, f.uid, CASE WHEN fu < f.id THEN 'duplicate_uid' WHEN fp < f.id THEN 'duplicate_path'
        WHEN f.code IS NOT NULL AND fc < f.id THEN 'duplicate_code'
        WHEN f.parentid IS NOT NULL AND f.parentid NOT IN (SELECT id FROM ids) THEN 'orphan' END AS reason FROM f)
SELECT id, uid, reason IS NULL AS loaded, reason FROM r
"""


def run_org_unit_load(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write loaded units, failures (reason plus the row as JSON) and one group link per unit and group."""
    checked = O.load_check(read_table(spark, base_dir, "org_units"))
    checked.filter("loaded").drop("loaded", "reason").write.parquet(f"{out_dir}/units")
    raw_cols = [c for c in checked.columns if c not in ("loaded", "reason")]
    checked.filter(~F.col("loaded")).select("id", "reason", F.to_json(F.struct(*raw_cols)).alias("object")).write.parquet(f"{out_dir}/failures")
    units = spark.read.parquet(f"{out_dir}/units")
    links = units.select(F.col("id").alias("organisationunitid"), F.explode("groups").alias("g")).select("organisationunitid", F.col("g.id").alias("orgunitgroupid")).distinct()
    links.write.parquet(f"{out_dir}/group_members")
    return {"loaded": units.count(), "failed": spark.read.parquet(f"{out_dir}/failures").count()}


def resolve_parents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each unit's parent from its path, its parent id and its registry parent, and whether they agree."""
    return O.resolve_parents(read_table(spark, base_dir, "org_units"))


RESOLVE_PARENTS_SQL = """
WITH reg AS (SELECT mflid, arg_min(uid, id) AS ruid FROM org_units WHERE mflid IS NOT NULL GROUP BY mflid),
base AS (SELECT o.id, nullif(string_split(o.path, '/')[o.hierarchylevel], '') AS parent_from_path, p.uid AS parent_by_id, reg.ruid AS parent_by_registry
         FROM org_units o LEFT JOIN org_units p ON p.id = o.parentid LEFT JOIN reg ON reg.mflid = o.mflparent)
SELECT id, parent_from_path, parent_by_id, parent_by_registry, parent_from_path IS NOT DISTINCT FROM parent_by_id AS consistent FROM base
"""


def org_unit_children(spark: SparkSession, base_dir: str, level: int = 3) -> DataFrame:
    """Direct children of every district-level unit."""
    return O.children_of(read_table(spark, base_dir, "org_units"), F.col("hierarchylevel") == level).select("parent_id", "parent_name", "child_id", "child_uid", "child_name")


ORG_UNIT_CHILDREN_SQL = """
SELECT p.id AS parent_id, p.name AS parent_name, c.id AS child_id, c.uid AS child_uid, c.name AS child_name
FROM org_units p JOIN org_units c ON c.parentid = p.id WHERE p.hierarchylevel = 3
"""


def org_unit_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The groups every unit belongs to."""
    return O.group_membership(read_table(spark, base_dir, "org_units"))


ORG_UNIT_GROUPS_SQL = """
SELECT id, uid, list_sort(list_distinct(list_transform(groups, lambda g: g.name))) AS group_names,
  len(list_distinct(list_transform(groups, lambda g: g.id)))::INT AS group_count FROM org_units
"""


def org_unit_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unit with each of its ancestors (and itself) and the distance to it."""
    return O.closure(read_table(spark, base_dir, "org_units"))


def rebuild_org_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths and levels recomputed from parent ids, flagged where they differ from the stored path."""
    return O.rebuild_paths(read_table(spark, base_dir, "org_units"))


def org_unit_batches(spark: SparkSession, base_dir: str, size: int = 50) -> DataFrame:
    """Levels 1-4 of the tree cut into send batches, parents' levels first."""
    return O.level_batches(read_table(spark, base_dir, "org_units"), size)


ORG_UNIT_BATCHES_SQL = """
WITH r AS (SELECT id, hierarchylevel AS level, ((row_number() OVER (PARTITION BY hierarchylevel ORDER BY id) - 1) // 50 + 1)::INT AS batch_no
           FROM org_units WHERE hierarchylevel BETWEEN 1 AND 4)
SELECT id, level, batch_no, dense_rank() OVER (ORDER BY level, batch_no)::INT AS send_order FROM r
"""


def normalize_geometries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supported geometries normalised to 2-D points and outer rings."""
    return G.normalize_geometries(read_table(spark, base_dir, "org_units"))


def points_in_org_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each facility lies in its claimed parent, and every sub-county that covers it."""
    return G.points_in_units(read_table(spark, base_dir, "org_units"))


def export_org_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded units in the destination's metadata shape, with parent references and clean geometry."""
    # The check is an aggregation over the whole tree; three parts of the export use its result.
    return unit_metadata(saved(O.load_check(read_table(spark, base_dir, "org_units")).filter("loaded"), "loaded-units"))


def unit_metadata(units: DataFrame) -> DataFrame:
    """Units in the destination's metadata shape; a parent outside ``units`` is NULL."""
    parents = units.select(F.col("id").alias("_pid"), F.col("uid").alias("parent"))
    geo = G.normalize_geometries(units).select(F.col("id").alias("_gid"), F.col("geometry").alias("clean_geometry"))
    df = units.join(parents, units["parentid"] == parents["_pid"], "left").join(geo, units["id"] == geo["_gid"], "left")
    return df.select(
        F.col("uid").alias("id"),
        "parent",
        "name",
        F.col("shortname").alias("short_name"),
        "code",
        F.col("hierarchylevel").cast("int").alias("level"),
        F.date_format("openingdate", "yyyy-MM-dd").alias("opening_date"),
        F.col("clean_geometry").alias("geometry"),
    )


def build_patches(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON patch 'add' operations for every sendable field of every unit."""
    return C.build_patches(read_table(spark, base_dir, "org_units"))


def apply_patches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each unit's stored document with its patch operations applied, all or nothing.

    The patches are the unit's own 'add' operations from :func:`build_patches`
    followed by a 'test' of the stored name, so a document whose name the
    patches change would be left as it was.
    """
    units = read_table(spark, base_dir, "org_units")
    docs = C.unit_documents(units)
    adds = C.build_patches(units).withColumn("seq", F.lit(0))
    tests = units.select("id", F.lit("/name").alias("path"), F.lit("test").alias("op"), F.regexp_replace(F.to_json(F.array("name")), r"^\[|\]$", "").alias("value"), F.lit(1).alias("seq"))
    return C.apply_patches(docs, adds.unionByName(tests))


def diff_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Investment statistics of each project added, changed or removed between consecutive fetches."""
    return C.diff_snapshots(read_table(spark, base_dir, "projects"))


def run_export_org_metadata(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write units in the destination's metadata shape, with levels, groups, attributes and members alongside."""
    loaded = saved(O.load_check(read_table(spark, base_dir, "org_units")).filter("loaded"), "loaded-units")
    unit_metadata(loaded).write.json(f"{out_dir}/organisationUnits")
    documents = org_unit_metadata_exports(spark, base_dir)
    for kind, folder in MD.KINDS.items():
        documents.filter(F.col("kind") == kind).select("document").write.text(f"{out_dir}/{folder}")
    # Group membership stays a flat table: a group may hold a large share of all units.
    members = loaded.select(F.explode("groups").alias("g"), F.col("uid").alias("unit")).select(F.col("g.uid").alias("group"), "unit")
    members.distinct().write.json(f"{out_dir}/organisationUnitGroupMembers")
    return {"units": loaded.count(), **{r["kind"]: r["count"] for r in documents.groupBy("kind").count().collect()}}


def org_unit_metadata_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels, groups and attribute definitions as documents in the destination's metadata shape."""
    return MD.metadata_documents(read_table(spark, base_dir, "definitions"))


ORG_UNIT_METADATA_EXPORTS_SQL = """
SELECT kind, uid AS id, json_merge_patch(json_object('id', uid, 'name', name), json_object('code', nullif(code, '')), CASE kind
    WHEN 'level' THEN json_object('level', level)
    WHEN 'group' THEN json_object('shortName', shortname)
    ELSE json_object('shortName', shortname, 'valueType', nullif(valuetype, ''), 'mandatory', mandatory, 'unique', isunique,
      'organisationUnitAttribute', CASE WHEN organisationunitattribute THEN true END) END)::VARCHAR AS document
FROM definitions WHERE kind IN ('level', 'group', 'attribute')
"""
