"""Sources and sinks: declared schemas, table loading, the load audit and marts."""

from .schema import TABLES, TABLE_NAMES
from .tables import BettingTables, conform, load_tables, read_table

__all__ = ["TABLES", "TABLE_NAMES", "BettingTables", "conform", "load_tables", "read_table"]
