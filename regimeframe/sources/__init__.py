"""Declared schemas, table readers and exchange formats."""

from regimeframe.sources.schemas import SCHEMAS
from regimeframe.sources.tables import Tables, workspace

__all__ = ["SCHEMAS", "Tables", "workspace"]
