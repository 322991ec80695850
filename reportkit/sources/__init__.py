"""Readers of the hub's inputs: Parquet tables, report bodies, mapping files and workbooks, extracts, projects."""
