"""Readers and writers: Parquet tables, text, JSON lines, delimited lines,
JDBC databases and partitioned catalog tables."""

from quarry.sources import catalog, delimited, files, tables

__all__ = ["catalog", "delimited", "files", "tables"]
