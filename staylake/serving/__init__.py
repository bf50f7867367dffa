"""Serving layer for revenue: snapshots in a database or a table, and a table of current totals."""
