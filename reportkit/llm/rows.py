"""Keep chosen rows of a table with all their columns, whatever the columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_one(docs: DataFrame, key: Column, preference: Column, kept: DataFrame) -> DataFrame:
    """One row of `docs` for each `key` that `kept` lists in its column of that name.

    Of rows with equal keys the one with the largest preference stays. The join has dealt the rows
    out by key already, so choosing among them moves nothing.
    """
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), preference.alias("preference"))
    joined = rows.join(kept.select("key").distinct(), "key")
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("preference")))
    return joined.withColumn("place", place).where("place = 1").select("row.*")
