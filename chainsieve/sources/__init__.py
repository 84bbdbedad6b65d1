"""Declared schemas, readers and writers."""

from chainsieve.sources.schemas import NATURAL_KEYS, SCHEMAS
from chainsieve.sources.tables import Tables, read_table

__all__ = ["NATURAL_KEYS", "SCHEMAS", "Tables", "read_table"]
