"""Readers, writers and shared scratch locations."""

from tessera.sources.tables import read_table, TableSet
from tessera.sources.scratch import shared_root, new_location

__all__ = [
    "read_table",
    "TableSet",
    "shared_root",
    "new_location",
]
