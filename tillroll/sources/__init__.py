"""Readers with declared schemas for every input table, and table writers."""

from tillroll.sources.tables import SCHEMAS, read_table, table_path
from tillroll.sources.writers import append_table, read_written, write_table

__all__ = ["SCHEMAS", "read_table", "table_path", "write_table", "read_written", "append_table"]
