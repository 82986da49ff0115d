"""Readers for the raw inputs: Parquet tables, CSV by position or by header, JSON."""

from rivulet.sources.tables import read_table

__all__ = ["read_table"]
