"""SQL dialects for the supported databases: PostgreSQL, and embedded Derby for single-node use."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from staylake.functions.money import is_finite
from staylake.schemas import MAX_NAME_LENGTH
from staylake.serving.days import DayPartition

_DASHBOARD_INDEX_COLUMNS = "(hotel_name, booking_date DESC)"


def format_column_definitions(columns: Mapping[str, str]) -> str:
    """Format column names and SQL types for a ``CREATE TABLE`` statement."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


class Dialect(ABC):
    """Base class for database-specific types and SQL. Table names are given as ``schema.table``."""

    instant_type: str
    name_type: str
    staging_table: str
    day_of_month: str
    connection_properties: Mapping[str, str] = {}
    jvm_properties: Mapping[str, str] = {}

    def revenue_columns(self) -> dict[str, str]:
        """Return the column names and SQL types of the revenue rows produced by :meth:`encode`."""
        return {
            "hotel_name": self.name_type,
            "booking_date": "DATE",
            "total": "DOUBLE PRECISION",
        }

    def snapshot_columns(self) -> dict[str, str]:
        """Return the column names and SQL types of the snapshot table."""
        return {"update_time": f"{self.instant_type} NOT NULL"} | self.revenue_columns()

    def encode(self, revenue_df: DataFrame) -> DataFrame:
        """Convert revenue rows to a representation the database can store."""
        return revenue_df

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Convert stored rows back to revenue rows, reversing :meth:`encode`."""
        return encoded_df

    @abstractmethod
    def create_snapshot_table(self, table: str) -> list[str]:
        """Return the DDL statements that create the snapshot table with no partitions."""

    @abstractmethod
    def create_snapshot_index(self, table: str) -> list[str]:
        """Return the DDL statements that index the snapshot table by hotel and descending date."""

    def parent_table(self, table: str) -> str:
        """Return the name of the parent table, which stores no rows but defines each partition's schema and index."""
        return table

    @abstractmethod
    def change_partitions(
        self, table: str, current_days: set[int], target_days: set[int]
    ) -> list[str]:
        """Return the DDL statements that change the daily partitions from ``current_days`` to ``target_days``."""

    @abstractmethod
    def upsert(
        self,
        table: str,
        staging_table: str,
        key_columns: Sequence[str],
        value_columns: Sequence[str],
    ) -> str:
        """Return the statement that upserts every row of ``staging_table`` into ``table``."""


class PostgreSql(Dialect):
    """PostgreSQL dialect, using native range partitioning."""

    instant_type = "TIMESTAMPTZ"
    name_type = f"VARCHAR({MAX_NAME_LENGTH})"
    staging_table = "UNLOGGED TABLE"
    day_of_month = "CAST(EXTRACT(DAY FROM {}) AS INTEGER)"
    # Send each batch as a multi-row INSERT instead of one statement per row.
    connection_properties = {"reWriteBatchedInserts": "true"}

    def create_snapshot_table(self, table: str) -> list[str]:
        column_definitions = format_column_definitions(self.snapshot_columns())
        return [
            f"CREATE TABLE IF NOT EXISTS {table} ({column_definitions}) PARTITION BY RANGE (update_time)"
        ]

    def create_snapshot_index(self, table: str) -> list[str]:
        index_name = f"idx_{table.partition('.')[2]}"
        return [
            f"CREATE INDEX IF NOT EXISTS {index_name} ON {table} {_DASHBOARD_INDEX_COLUMNS}",
            f"CREATE INDEX IF NOT EXISTS {index_name}_time ON {table} USING BRIN (update_time)",
        ]

    def change_partitions(
        self, table: str, current_days: set[int], target_days: set[int]
    ) -> list[str]:
        to_create = [
            DayPartition(table, day) for day in sorted(target_days - current_days)
        ]
        to_drop = [
            DayPartition(table, day) for day in sorted(current_days - target_days)
        ]
        return [
            f"CREATE TABLE {partition.name} PARTITION OF {table} "
            f"FOR VALUES FROM ('{partition.start.isoformat()}') TO ('{partition.end.isoformat()}')"
            for partition in to_create
        ] + [f"DROP TABLE {partition.name}" for partition in to_drop]

    def upsert(
        self,
        table: str,
        staging_table: str,
        key_columns: Sequence[str],
        value_columns: Sequence[str],
    ) -> str:
        columns = ", ".join([*key_columns, *value_columns])
        updates = ", ".join(f"{name} = EXCLUDED.{name}" for name in value_columns)
        return (
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table} "
            f"ON CONFLICT ({', '.join(key_columns)}) DO UPDATE SET {updates}"
        )


class Derby(Dialect):
    """Derby dialect, emulating partitioning with one table per day and a ``UNION ALL`` view.

    With no partitions, the view selects from an empty parent table. Derby cannot store NaN or
    infinity, so non-finite totals are stored as text in ``special_total``.
    """

    instant_type = "TIMESTAMP"
    # Derby measures length in UTF-16 code units, and a code point can take two.
    name_type = f"VARCHAR({2 * MAX_NAME_LENGTH})"
    staging_table = "TABLE"
    day_of_month = "DAY({})"
    # Derby's defaults target single-row writes. A snapshot far exceeds the default cache, sort buffer and log sizes.
    jvm_properties = {
        "derby.storage.pageSize": "16384",
        "derby.storage.pageCacheSize": "2000",
        "derby.storage.sortBufferMax": "100000",
        "derby.storage.logBufferSize": "524288",
        "derby.storage.logSwitchInterval": "16000000",
        "derby.storage.checkpointInterval": "128000000",
    }

    def revenue_columns(self) -> dict[str, str]:
        return super().revenue_columns() | {"special_total": "VARCHAR(9)"}

    def encode(self, revenue_df: DataFrame) -> DataFrame:
        total = col("total")
        special_total = when(~is_finite(total), total.cast("string")).otherwise("")
        return revenue_df.withColumns(
            {"total": when(is_finite(total), total), "special_total": special_total}
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        special_total = nullif("special_total", lit("")).cast("double")
        return encoded_df.withColumn("total", coalesce("total", special_total)).drop(
            "special_total"
        )

    def parent_table(self, table: str) -> str:
        return f"{table}_parent"

    def create_snapshot_table(self, table: str) -> list[str]:
        parent = self.parent_table(table)
        return [
            self._create_table(parent),
            f"CREATE VIEW {table} AS SELECT * FROM {parent}",
        ]

    def create_snapshot_index(self, table: str) -> list[str]:
        return [self._create_index(self.parent_table(table))]

    def change_partitions(
        self, table: str, current_days: set[int], target_days: set[int]
    ) -> list[str]:
        def get_partition_names(days: set[int]) -> list[str]:
            return [DayPartition(table, day).name for day in sorted(days)]

        if current_days == target_days:
            return []
        statements = [f"DROP VIEW {table}"]
        statements += [
            f"DROP TABLE {name}"
            for name in get_partition_names(current_days - target_days)
        ]
        for name in get_partition_names(target_days - current_days):
            statements += [self._create_table(name), self._create_index(name)]
        view_query = " UNION ALL ".join(
            f"SELECT * FROM {name}"
            for name in get_partition_names(target_days) or [self.parent_table(table)]
        )
        return [*statements, f"CREATE VIEW {table} AS {view_query}"]

    def upsert(
        self,
        table: str,
        staging_table: str,
        key_columns: Sequence[str],
        value_columns: Sequence[str],
    ) -> str:
        columns = [*key_columns, *value_columns]
        merge_condition = " AND ".join(f"t.{name} = s.{name}" for name in key_columns)
        return (
            f"MERGE INTO {table} t USING {staging_table} s ON {merge_condition} "
            f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{name} = s.{name}' for name in value_columns)} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) "
            f"VALUES ({', '.join(f's.{name}' for name in columns)})"
        )

    def _create_table(self, table: str) -> str:
        return f"CREATE TABLE {table} ({format_column_definitions(self.snapshot_columns())})"

    def _create_index(self, table: str) -> str:
        return f"CREATE INDEX {table}_idx ON {table} {_DASHBOARD_INDEX_COLUMNS}"


def get_dialect(url: str) -> Dialect:
    """Return the dialect for a JDBC URL."""
    if url.startswith("jdbc:postgresql:"):
        return PostgreSql()
    if url.startswith("jdbc:derby:"):
        return Derby()
    raise ValueError("the database URL must start with jdbc:postgresql: or jdbc:derby:")
