"""Readers and writers: raw tables, catalog tables, partitioned snapshots, topics."""

from tidemark.sources.tables import SCHEMAS, read_csv, read_source, read_table

__all__ = ["SCHEMAS", "read_csv", "read_source", "read_table"]
