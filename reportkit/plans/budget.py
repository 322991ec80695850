"""Budget and indicator jobs over a folder of hub tables.

Each query function takes a session and the folder holding the tables
(``<base_dir>/<table>.parquet``) and returns a DataFrame; ``run_*`` jobs also
write their outputs. The ``*_SQL`` constants state the same results in plain
SQL over the tables registered under their names; tests compare the two.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.operators import budget as B
from reportkit.operators import mapping as M
from reportkit.operators.joins import bounded_broadcast
from reportkit.operators.sync import budget_totals as totals_of_outturns
from reportkit.operators.sync import sync_indicators, sync_outturns, to_value_requests
from reportkit.sources.tables import read_table

# Start and end years of each fiscal-year label (split on - or /, trimmed).
_FY_CTE = """
fy_parts AS (
  SELECT *, string_split_regex(regexp_replace(Fiscal_Year, '^\\s+|\\s+$', '', 'g'), '[-/]') AS _parts FROM {src}
),
fy AS (
  SELECT * EXCLUDE (_parts),
    regexp_replace(_parts[1], '^\\s+|\\s+$', '', 'g') AS fy_start,
    CASE WHEN len(_parts) > 1 THEN regexp_replace(_parts[2], '^\\s+|\\s+$', '', 'g')
         ELSE regexp_replace(_parts[1], '^\\s+|\\s+$', '', 'g') END AS fy_end
  FROM fy_parts WHERE Fiscal_Year IS NOT NULL AND regexp_replace(_parts[1], '^\\s+|\\s+$', '', 'g') <> ''
)"""

_PERIOD = """CASE {label} WHEN 'Q1' THEN fy_start || 'Q3' WHEN 'Q2' THEN fy_start || 'Q4'
  WHEN 'Q3' THEN fy_end || 'Q1' WHEN 'Q4' THEN fy_end || 'Q2' ELSE fy_start || 'July' END"""

_ROUND = "regexp_replace(printf('%.0f', {x}), '^-0$', '0')"


def fiscal_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct fiscal-year label of outturns and indicators with its five calendar periods."""
    labels = read_table(spark, base_dir, "outturns").select("Fiscal_Year").unionByName(read_table(spark, base_dir, "indicators").select("Fiscal_Year"))
    return B.fiscal_period_table(labels)


FISCAL_PERIODS_SQL = (
    "WITH src AS (SELECT DISTINCT Fiscal_Year FROM (SELECT Fiscal_Year FROM outturns UNION ALL SELECT Fiscal_Year FROM indicators)),"
    + _FY_CTE.format(src="src")
    + """
SELECT Fiscal_Year AS fiscal_year, label, """
    + _PERIOD.format(label="label")
    + """ AS period
FROM fy, (VALUES ('Q1'), ('Q2'), ('Q3'), ('Q4'), ('annual')) AS l(label)"""
)


def map_org_units(spark: SparkSession, base_dir: str, instance: str = "planning-hub") -> DataFrame:
    """Each distinct vote code of outturns and indicators with its destination org unit."""
    votes = (
        read_table(spark, base_dir, "outturns").select("Vote_Code").unionByName(read_table(spark, base_dir, "indicators").select("Vote_Code")).distinct()
    )
    lookup = M.org_unit_lookup(read_table(spark, base_dir, "mappings"), instance)
    return M.resolve_codes(votes, "Vote_Code", lookup).select(F.col("Vote_Code").alias("vote_code"), "mapping_id", "org_unit")


MAP_ORG_UNITS_SQL = """
WITH votes AS (SELECT DISTINCT Vote_Code FROM (SELECT Vote_Code FROM outturns UNION ALL SELECT Vote_Code FROM indicators)),
w AS (SELECT code, min(id) AS mapping_id FROM mappings WHERE what = 'ou' AND instance_name = 'planning-hub' GROUP BY code)
SELECT v.Vote_Code AS vote_code, w.mapping_id, m.dest_orgunit AS org_unit
FROM votes v LEFT JOIN w ON v.Vote_Code = w.code LEFT JOIN mappings m ON m.id = w.mapping_id
"""


def map_data_elements(spark: SparkSession, base_dir: str, instance: str = "planning-hub") -> DataFrame:
    """Each distinct budget item code of outturns with its destination data element."""
    items = read_table(spark, base_dir, "outturns").select("Item_Code").distinct()
    lookup = M.element_lookup(read_table(spark, base_dir, "mappings"), instance)
    return M.resolve_codes(items, "Item_Code", lookup).select(F.col("Item_Code").alias("item_code"), "mapping_id", "data_element")


MAP_DATA_ELEMENTS_SQL = """
WITH items AS (SELECT DISTINCT Item_Code FROM outturns),
w AS (SELECT code, min(id) AS mapping_id FROM mappings WHERE what = 'de' AND instance_name = 'planning-hub' GROUP BY code)
SELECT i.Item_Code AS item_code, w.mapping_id, m.dataelement AS data_element
FROM items i LEFT JOIN w ON i.Item_Code = w.code LEFT JOIN mappings m ON m.id = w.mapping_id
"""


def attach_combos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each outturn and indicator measure with its disaggregation and fallbacks."""
    return M.attach_combos(read_table(spark, base_dir, "combos"))


ATTACH_COMBOS_SQL = """
WITH measures(family, measure) AS (VALUES ('outturn','approved'), ('outturn','revised'), ('outturn','release'), ('outturn','expenditure'),
  ('indicator','indicator_actual'), ('indicator','indicator_target_y1'), ('indicator','reason_for_variance')),
d AS (SELECT uid FROM combos WHERE key = 'default')
SELECT family, measure,
  CASE WHEN c.key IS NOT NULL THEN c.uid WHEN family = 'outturn' THEN coalesce((SELECT uid FROM d), '') ELSE '' END AS uid,
  CASE WHEN c.key IS NOT NULL THEN c.option ELSE '' END AS option,
  CASE WHEN c.key IS NOT NULL THEN c.combo ELSE '' END AS combo
FROM measures LEFT JOIN combos c ON c.key = measure AND coalesce(c.uid, '') <> ''
"""


def unpivot_outturns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release, expenditure and approved-budget cells of every outturn row on calendar periods."""
    return B.unpivot_outturns(read_table(spark, base_dir, "outturns"))


_OUTTURN_CELLS = """
cells AS (
  SELECT fy.*, c.measure, c.label, c.amount FROM fy,
  LATERAL (VALUES ('release','Q1',Q1Release), ('expenditure','Q1',Q1Expenditure), ('release','Q2',Q2Release), ('expenditure','Q2',Q2Expenditure),
                  ('release','Q3',Q3Release), ('expenditure','Q3',Q3Expenditure), ('release','Q4',Q4Release), ('expenditure','Q4',Q4Expenditure),
                  ('approved','annual',ApprovedBudget)) AS c(measure, label, amount)
  WHERE c.amount IS NOT NULL AND c.amount <> 0
)"""

UNPIVOT_OUTTURNS_SQL = (
    "WITH"
    + _FY_CTE.format(src="outturns")
    + ","
    + _OUTTURN_CELLS
    + """
SELECT Vote_Code AS vote_code, Programme_Code AS programme_code, Department_Code AS department_code, Project_Code AS project_code,
  Budget_Output_Code AS budget_output_code, Item_Code AS item_code, measure, """
    + _PERIOD.format(label="label")
    + " AS period, "
    + _ROUND.format(x="amount")
    + " AS value FROM cells"
)


def unpivot_quarter_columns(spark: SparkSession, base_dir: str, fiscal_year: str = "2024-2025") -> DataFrame:
    """Every quarter-named amount column of the outturn table for one fiscal year, zeros kept."""
    return B.unpivot_quarter_columns(read_table(spark, base_dir, "outturns"), fiscal_year)


UNPIVOT_QUARTER_COLUMNS_SQL = (
    """
SELECT Vote_Code AS vote_code, Item_Code AS item_code, Department_Code AS department_code, Project_Code AS project_code, c.measure, c.period, """
    + _ROUND.format(x="c.amount")
    + """ AS value
FROM outturns, LATERAL (VALUES ('release','2024Q3',Q1Release), ('expenditure','2024Q3',Q1Expenditure), ('release','2024Q4',Q2Release),
  ('expenditure','2024Q4',Q2Expenditure), ('release','2025Q1',Q3Release), ('expenditure','2025Q1',Q3Expenditure),
  ('release','2025Q2',Q4Release), ('expenditure','2025Q2',Q4Expenditure), ('approvedbudget','2024July',ApprovedBudget)) AS c(measure, period, amount)
WHERE c.amount IS NOT NULL"""
)


def unpivot_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly performance, first-year target and variance comments of every indicator row."""
    return B.unpivot_indicators(read_table(spark, base_dir, "indicators"))


_INDICATOR_CELLS = """
cells AS (
  SELECT fy.*, c.measure, c.label, c.value AS cell, c.reason FROM fy,
  LATERAL (VALUES ('actual','Q1',Q1_Actual_Target,Q1_Reason_For_Variation), ('actual','Q2',Q2_Cum_Performance,Q2_Reason_For_Variation),
                  ('actual','Q3',Q3_Cum_Performance,Q3_Reason_For_Variation), ('actual','Q4',Q4_Cum_Performance,Q4_Reason_For_Variation),
                  ('target_y1','annual',Target_Y1,NULL)) AS c(measure, label, value, reason)
  WHERE c.value IS NOT NULL AND c.value <> ''
),
rows AS (
  SELECT *, 'value' AS kind, cell AS value, CAST(NULL AS VARCHAR) AS comment FROM cells
  UNION ALL
  SELECT *, 'comment' AS kind, CAST(NULL AS VARCHAR) AS value, reason AS comment FROM cells WHERE coalesce(reason, '') <> ''
)"""

UNPIVOT_INDICATORS_SQL = (
    "WITH"
    + _FY_CTE.format(src="indicators")
    + ","
    + _INDICATOR_CELLS
    + """
SELECT Vote_Code AS vote_code, PIAP_Output_Indicator_Code AS indicator_code, measure, kind, """
    + _PERIOD.format(label="label")
    + " AS period, value, comment FROM rows"
)


def find_duplicate_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Element mapping codes that collide after trimming and lower-casing within a source."""
    return M.find_duplicate_mappings(read_table(spark, base_dir, "mappings"))


FIND_DUPLICATE_MAPPINGS_SQL = """
SELECT source_name, lower(regexp_replace(code, '^\\s+|\\s+$', '', 'g')) AS normalized_code, list_sort(list(id)) AS ids, list_sort(list(code)) AS codes
FROM mappings WHERE what = 'de' GROUP BY ALL HAVING count(*) > 1
"""


def map_codes_normalized(spark: SparkSession, base_dir: str, source: str = "indicator-feed") -> DataFrame:
    """Each distinct indicator code with its data element, matched ignoring case and surrounding space.

    When the source's codes collide after normalisation the lookup fails and
    the result is empty.
    """
    codes = read_table(spark, base_dir, "indicators").select(F.col("PIAP_Output_Indicator_Code").alias("indicator_code")).distinct()
    empty = codes.limit(0).select("indicator_code", F.lit(None).cast("bigint").alias("mapping_id"), F.lit(None).cast("string").alias("data_element"))
    try:
        lookup = M.normalized_element_lookup(read_table(spark, base_dir, "mappings"), source)
    except M.DuplicateMappingError:
        return empty
    keyed = codes.withColumn("_k", F.lower(F.regexp_replace("indicator_code", r"^\s+|\s+$", "")))
    return keyed.join(bounded_broadcast(lookup), keyed["_k"] == lookup["key"], "left").select("indicator_code", "mapping_id", "data_element")


MAP_CODES_NORMALIZED_SQL = """
WITH m AS (SELECT lower(regexp_replace(code, '^\\s+|\\s+$', '', 'g')) AS k, id, dataelement FROM mappings WHERE what = 'de' AND source_name = 'indicator-feed'),
ok AS (SELECT count(*) = count(DISTINCT k) AS fine FROM m),
codes AS (SELECT DISTINCT PIAP_Output_Indicator_Code AS indicator_code FROM indicators)
SELECT c.indicator_code, m.id AS mapping_id, m.dataelement AS data_element
FROM codes c LEFT JOIN m ON lower(regexp_replace(c.indicator_code, '^\\s+|\\s+$', '', 'g')) = m.k
WHERE (SELECT fine FROM ok)
"""


def budget_outturn_sync(spark: SparkSession, base_dir: str, instance: str = "planning-hub") -> DataFrame:
    """Data values of every mappable outturn row on calendar periods."""
    facts, _ = sync_outturns(read_table(spark, base_dir, "outturns"), read_table(spark, base_dir, "mappings"), read_table(spark, base_dir, "combos"), instance)
    return facts


BUDGET_OUTTURN_SYNC_SQL = (
    "WITH"
    + _FY_CTE.format(src="outturns")
    + ","
    + _OUTTURN_CELLS
    + """,
ou AS (SELECT code, arg_min(dest_orgunit, id) AS org_unit FROM mappings WHERE what = 'ou' AND instance_name = 'planning-hub' GROUP BY code),
de AS (SELECT code, arg_min(dataelement, id) AS data_element FROM mappings WHERE what = 'de' AND instance_name = 'planning-hub' GROUP BY code),
dflt AS (SELECT uid FROM combos WHERE key = 'default')
SELECT ou.org_unit, de.data_element, """
    + _PERIOD.format(label="label")
    + """ AS period, measure,
  CASE WHEN coalesce(c.uid, '') <> '' THEN c.uid ELSE (SELECT uid FROM dflt) END AS attribute_option_combo, """
    + _ROUND.format(x="amount")
    + """ AS value
FROM cells JOIN ou ON ou.code = cells.Vote_Code JOIN de ON de.code = cells.Item_Code LEFT JOIN combos c ON c.key = cells.measure"""
)


def local_outturn_sync(spark: SparkSession, base_dir: str, instance: str = "planning-hub") -> DataFrame:
    """Data values of every mappable outturn row of local governments, zeros included."""
    tables = [read_table(spark, base_dir, name) for name in ("local_outturns", "mappings", "combos")]
    return sync_outturns(*tables, instance, separator="_", zeros=True)[0]


def run_local_outturn_sync(spark: SparkSession, base_dir: str, out_dir: str, instance: str = "planning-hub") -> dict:
    """Write the facts of local outturns, and the rows left out with the reason, under ``out_dir``."""
    tables = [read_table(spark, base_dir, name) for name in ("local_outturns", "mappings", "combos")]
    for name, rows in zip(("facts", "rejects"), sync_outturns(*tables, instance, separator="_", zeros=True)):
        rows.write.parquet(f"{out_dir}/{name}")
    return {name: spark.read.parquet(f"{out_dir}/{name}").count() for name in ("facts", "rejects")}


# As for outturns, but quarter columns are named Q1_Release and so on, and zeros count.
LOCAL_OUTTURN_SYNC_SQL = re.sub(
    "(Q[1-4])(Release|Expenditure)", r"\1_\2", BUDGET_OUTTURN_SYNC_SQL.replace("FROM outturns", "FROM local_outturns").replace(" AND c.amount <> 0", "")
)


def _all_outturns(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, name) for name in ("outturns", "local_outturns", "mappings", "combos")]


def budget_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Central and local budget amounts summed where they share unit, item, period and measure."""
    return totals_of_outturns(*_all_outturns(spark, base_dir))[0]


def run_budget_totals(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write the totals, and the rows left out with the reason, under ``out_dir``."""
    for name, rows in zip(("totals", "rejects"), totals_of_outturns(*_all_outturns(spark, base_dir))):
        rows.write.parquet(f"{out_dir}/{name}")
    return {name: spark.read.parquet(f"{out_dir}/{name}").count() for name in ("totals", "rejects")}


_CELL_SQL = "SELECT org_unit, data_element, period, measure, attribute_option_combo, amount::DECIMAL(20, 2) AS amount FROM ({facts})"


def _amount_sql(facts: str, table: str) -> str:
    """The facts of one table with unrounded amounts, zeros included and copies counted once."""
    return _CELL_SQL.format(facts=facts.replace(_ROUND.format(x="amount") + " AS value", "amount").replace(" AND c.amount <> 0", "").replace(f"FROM {table}", f"FROM (SELECT DISTINCT * FROM {table})"))


BUDGET_TOTALS_SQL = (
    "SELECT org_unit, data_element, period, measure, attribute_option_combo, sum(amount)::DECIMAL(38, 2) AS total, count(*) AS cells FROM ("
    + _amount_sql(BUDGET_OUTTURN_SYNC_SQL, "outturns")
    + " UNION ALL "
    + _amount_sql(LOCAL_OUTTURN_SYNC_SQL, "local_outturns")
    + ") GROUP BY ALL"
)


def indicator_sync(spark: SparkSession, base_dir: str, instance: str = "planning-hub", source: str = "indicator-feed") -> DataFrame:
    """Data values and variance comments of every mappable indicator row.

    When the source's element codes collide after normalisation the load
    fails and the result is empty.
    """
    indicators = read_table(spark, base_dir, "indicators")
    try:
        facts, _ = sync_indicators(indicators, read_table(spark, base_dir, "mappings"), read_table(spark, base_dir, "combos"), instance, source)
    except M.DuplicateMappingError:
        schema = "org_unit string, data_element string, period string, category_option_combo string, attribute_option_combo string, category_combo string, category_option string, value string, comment string"
        return spark.createDataFrame([], schema)
    return facts


INDICATOR_SYNC_SQL = (
    "WITH"
    + _FY_CTE.format(src="indicators")
    + ","
    + _INDICATOR_CELLS
    + """,
ou AS (SELECT code, arg_min(dest_orgunit, id) AS org_unit FROM mappings WHERE what = 'ou' AND instance_name = 'planning-hub' GROUP BY code),
m AS (SELECT lower(regexp_replace(code, '^\\s+|\\s+$', '', 'g')) AS k, dataelement FROM mappings WHERE what = 'de' AND source_name = 'indicator-feed'),
ok AS (SELECT count(*) = count(DISTINCT k) AS fine FROM m),
cb AS (SELECT CASE key WHEN 'indicator_actual' THEN 'actual' ELSE 'target_y1' END AS measure, uid, option, combo
       FROM combos WHERE key IN ('indicator_actual', 'indicator_target_y1') AND coalesce(uid, '') <> '')
SELECT ou.org_unit, m.dataelement AS data_element, """
    + _PERIOD.format(label="label")
    + """ AS period,
  coalesce(cb.uid, '') AS category_option_combo, coalesce(cb.uid, '') AS attribute_option_combo,
  coalesce(cb.combo, '') AS category_combo, coalesce(cb.option, '') AS category_option, value, comment
FROM rows JOIN ou ON ou.code = rows.Vote_Code
JOIN m ON m.k = lower(regexp_replace(rows.PIAP_Output_Indicator_Code, '^\\s+|\\s+$', '', 'g'))
LEFT JOIN cb ON cb.measure = rows.measure
WHERE (SELECT fine FROM ok)"""
)


def value_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """One single-value request parameter set per synced indicator fact."""
    return to_value_requests(indicator_sync(spark, base_dir))


TO_VALUE_REQUESTS_SQL = (
    "WITH facts AS ("
    + INDICATOR_SYNC_SQL
    + """)
SELECT coalesce(data_element, '') AS de, coalesce(period, '') AS pe, coalesce(org_unit, '') AS ou,
  coalesce(category_option_combo, '') AS co, coalesce(category_combo, '') AS cc, coalesce(category_option, '') AS cp,
  CASE WHEN coalesce(value, '') <> '' THEN value END AS value,
  CASE WHEN coalesce(comment, '') <> '' THEN json_object('explanation', comment, 'attachment', '')::VARCHAR END AS comment
FROM facts"""
)


def run_budget_outturn_sync(spark: SparkSession, base_dir: str, out_dir: str, instance: str = "planning-hub") -> dict:
    """Write outturn facts, rejects (with reasons) and one value request per fact under ``out_dir``."""
    facts, rejects = sync_outturns(read_table(spark, base_dir, "outturns"), read_table(spark, base_dir, "mappings"), read_table(spark, base_dir, "combos"), instance)
    facts.write.parquet(f"{out_dir}/facts")
    written = spark.read.parquet(f"{out_dir}/facts")
    rejects.write.parquet(f"{out_dir}/rejects")
    to_value_requests(written).write.json(f"{out_dir}/requests")
    return {"facts": written.count(), "rejects": spark.read.parquet(f"{out_dir}/rejects").count()}


def run_indicator_sync(spark: SparkSession, base_dir: str, out_dir: str, instance: str = "planning-hub", source: str = "indicator-feed") -> dict:
    """Write indicator facts, rejects and value requests; raises when element codes collide."""
    facts, rejects = sync_indicators(read_table(spark, base_dir, "indicators"), read_table(spark, base_dir, "mappings"), read_table(spark, base_dir, "combos"), instance, source)
    facts.write.parquet(f"{out_dir}/facts")
    written = spark.read.parquet(f"{out_dir}/facts")
    rejects.write.parquet(f"{out_dir}/rejects")
    to_value_requests(written).write.json(f"{out_dir}/requests")
    return {"facts": written.count(), "rejects": spark.read.parquet(f"{out_dir}/rejects").count()}
