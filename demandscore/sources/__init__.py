"""Readers for the scoring inputs (Parquet folders, catalog tables, JDBC) and the planning grid."""

from demandscore.sources.tables import Inputs, load_sources, read_inputs, read_table

__all__ = ["Inputs", "load_sources", "read_inputs", "read_table"]
