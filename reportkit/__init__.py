"""reportkit: turn operational records into validated reporting data with Spark.

The library is a set of plain functions from DataFrames to DataFrames. Mapping
tables, rule tables and combos are DataFrames too, joined to the facts rather
than looked up row by row. Jobs that must persist results (outboxes, ledgers,
rejects) take an output folder and write with Spark writers.
"""

__all__ = ["session"]
