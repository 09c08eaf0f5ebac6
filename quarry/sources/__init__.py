"""Readers, writers and persistence of fitted steps."""

from quarry.sources.tables import load_table, read_table, write_table
from quarry.sources.schemas import SCHEMAS

__all__ = ["load_table", "read_table", "write_table", "SCHEMAS"]
