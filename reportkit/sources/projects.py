"""Landed project records: a JSON array of nested projects read with the project model.

Fields outside the model are dropped; ``investment_stats`` stays JSON text
(its keys vary between fetches) and is parsed where it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROJECT_SCHEMA = (
    "id bigint, name string, classification string, budget_code string, start_date string, end_date string, project_status string, "
    "program struct<code:string,name:string>, "
    "project_organization struct<code:string,name:string,parent:struct<code:string,name:string>>, "
    "current_project_detail struct<outputs:array<struct<name:string,description:string>>, investment_stats:string, "
    "activities:array<struct<name:string,start_date:string,end_date:string>>, locations:array<struct<location:struct<name:string>>>, "
    "outcomes:array<struct<name:string,indicators:array<struct<name:string,baseline:string,assumptions:string,risk_factors:string,"
    "verification_means:string,targets:map<string,string>>>>>>"
)


def read_projects(spark: SparkSession, path: str, fetched_at: str | None = None) -> DataFrame:
    """Projects from landed JSON files under ``path`` (each file an array of project objects).

    ``fetched_at`` stamps the fetch time when the files do not carry one.
    """
    df = spark.read.schema(PROJECT_SCHEMA).option("multiLine", "true").json(path)
    stamp = F.to_timestamp(F.lit(fetched_at)) if fetched_at else F.current_timestamp()
    return df.withColumn("fetched_at", stamp)
