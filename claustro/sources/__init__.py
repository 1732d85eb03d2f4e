"""Typed scans and writers of the stored tables and the raw inputs."""

from claustro.sources.tables import (
    read_input,
    read_stored,
    read_table,
    read_tables,
    table_counts,
)

__all__ = ["read_input", "read_stored", "read_table", "read_tables", "table_counts"]
