"""Parts of a timestamp in UTC, whatever time zone the session has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _whole(time: Column, seconds: int) -> Column:
    return F.floor(F.unix_seconds(time) / seconds)


def utc_date(time: Column) -> Column:
    """Calendar date."""
    return F.date_add(F.lit("1970-01-01").cast("date"), _whole(time, 86_400).cast("int"))


def utc_hour(time: Column) -> Column:
    """Hour of the day, 0 to 23."""
    return F.pmod(_whole(time, 3_600), F.lit(24)).cast("int")


def utc_minute(time: Column) -> Column:
    """Minute of the hour, 0 to 59."""
    return F.pmod(_whole(time, 60), F.lit(60)).cast("int")
