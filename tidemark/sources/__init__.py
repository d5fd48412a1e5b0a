"""Typed readers for the event tables and parsers for raw log lines."""

from tidemark.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
