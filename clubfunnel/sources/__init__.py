"""Reading the warehouse tables and keeping versioned tables of our own."""

from clubfunnel.sources.warehouse import (
    Sources,
    SchemaMismatch,
    read_table,
    warehouse_sources,
    source_row_counts,
)
from clubfunnel.sources.store import VersionedTable, AppendTable, work_root

__all__ = [
    "Sources", "SchemaMismatch", "read_table", "warehouse_sources", "source_row_counts",
    "VersionedTable", "AppendTable", "work_root",
]
