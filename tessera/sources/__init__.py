"""Readers: Parquet tables, delimited text, nested JSON, plain text lines and file listings."""

from tessera.sources.files import file_inventory
from tessera.sources.tables import read_table
from tessera.sources.text import read_delimited, read_lines, read_nested_json

__all__ = ["file_inventory", "read_delimited", "read_lines", "read_nested_json", "read_table"]
