"""Readers, writers and the warehouse that holds landed tables, views and marts."""

from shopmart.sources.tables import RAW_TABLES, read_source, read_sources
from shopmart.sources.warehouse import MartsNotBuilt, Warehouse

__all__ = ["RAW_TABLES", "MartsNotBuilt", "Warehouse", "read_source", "read_sources"]
