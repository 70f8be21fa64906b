"""Readers for the landed tables, always with declared schemas."""

from panelkit.sources.landed import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
