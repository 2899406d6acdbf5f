"""Readers for tables, text lines and raw CSV feeds."""

from sparkstats.sources.tables import load_table, table_path
from sparkstats.sources.text import read_lines

__all__ = ["load_table", "table_path", "read_lines"]
