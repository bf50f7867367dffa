"""Partitioned Parquet tables with a write history and a file manifest.

Each table supports one writer at a time. Data files are only written and deleted by Spark's own
``INSERT``, overwrite and ``DROP PARTITION`` commands.
"""

from staylake.tables.base import Table
from staylake.tables.catalog import CatalogTable, ensure_database
from staylake.tables.folder import FolderTable

__all__ = ["CatalogTable", "FolderTable", "Table", "ensure_database"]
