"""Declared schemas, table readers and writers."""

from comptoir.sources.schemas import SCHEMAS
from comptoir.sources.tables import read_table, read_tables, stream_table

__all__ = ["SCHEMAS", "read_table", "read_tables", "stream_table"]
