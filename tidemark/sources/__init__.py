"""Table sources: stored tables, named views and replayable streams."""

from tidemark.sources.tables import load, named_table, register_views, TABLE_SCHEMAS

__all__ = ["load", "named_table", "register_views", "TABLE_SCHEMAS"]
