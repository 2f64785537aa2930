"""Table sources and sinks with declared schemas."""

from headwaylab.sources.sheets import import_sheets, read_sheet
from headwaylab.sources.tables import SCHEMAS, read_table, tables

__all__ = ["SCHEMAS", "import_sheets", "read_sheet", "read_table", "tables"]
