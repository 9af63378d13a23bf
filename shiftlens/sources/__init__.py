"""Sources: typed table readers, reply intake, XML flattening, request fetch."""

from shiftlens.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
