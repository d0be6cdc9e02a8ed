"""Sinks: stored Parquet tables, partition replacement, staged merges and views."""

from strata.sinks.warehouse import SchemaMismatchError, Warehouse, check_schema, default_root

__all__ = ["SchemaMismatchError", "Warehouse", "check_schema", "default_root"]
