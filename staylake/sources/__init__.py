"""Readers and writers for external data: CSV files and stored extracts."""
