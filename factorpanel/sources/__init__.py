"""Readers of the landed tables and the stage-table store."""

from factorpanel.sources.tables import TableStore, read_table

__all__ = ["TableStore", "read_table"]
