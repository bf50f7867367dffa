"""Spark pipelines that load hotel bookings from CSV into day-partitioned tables and a serving database."""

__version__ = "0.1.0"
