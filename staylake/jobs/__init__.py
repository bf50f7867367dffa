"""Batch jobs that read files or tables, apply operators and write tables."""
