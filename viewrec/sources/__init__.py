"""Readers for source tables and writers for results: Parquet, databases, CSV and JSON."""

from viewrec.sources.store import Store
from viewrec.sources.tables import Sources

__all__ = ["Sources", "Store"]
