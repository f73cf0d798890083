"""Readers of the survey tables and of delivered survey CSV text."""

from tractml.sources.tables import read_table

__all__ = ["read_table"]
