"""Managed and external tables registered in the Spark catalog."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from staylake import files
from staylake.scratch import ScratchDir
from staylake.tables.base import (
    DYNAMIC_OVERWRITE_OPTIONS,
    STATIC_OVERWRITE_OPTIONS,
    Table,
    WriteResult,
)
from staylake.tables.manifest import write_manifest
from staylake.tables.partitions import (
    NULL_PARTITION,
    PARQUET,
    PartitionValue,
    get_partition_values,
    to_sql_literal,
    sql_name,
)

AUTO_MANIFEST_PROPERTY = "staylake.manifest.auto_refresh"


class CatalogTable(Table):
    """A catalog table identified as ``database.table``.

    The first write creates it as a managed table. A missing database is also created, at
    ``database_location`` or else in the warehouse directory. ``file_format`` can be any Spark
    file format, but manifests, compaction and archiving require Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        partition_column: str | None = "day_key",
        database_location: str | None = None,
        file_format: str = PARQUET,
    ):
        super().__init__(spark, name, partition_column)
        self.name = name
        self.sql_name = sql_name(name)
        self.database_location = database_location
        self._new_format = file_format

    @property
    def file_format(self) -> str:
        """The table's file format, or the format it will be created with."""
        return self._details["provider"].lower() if self.exists() else self._new_format

    @property
    def location(self) -> str:
        """The storage location registered in the catalog."""
        return self._details["location"]

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.sql_name)

    def schema(self) -> StructType:
        return self.read().schema

    def stored_partition_column(self) -> str | None:
        first_column, *other_columns = self._details.get("partition_columns", [None])
        return None if other_columns else first_column

    def read(self) -> DataFrame:
        return self.spark.table(self.sql_name)

    def stream(self, **options: str | int) -> DataFrame:
        return self.spark.readStream.options(**options).table(self.sql_name)

    def refresh(self) -> None:
        self.sync_partitions()
        if self.auto_manifest():
            write_manifest(self)

    def sync_partitions(self) -> None:
        """Sync the catalog's partitions with storage, including any left by a failed load."""
        if self.partition_column:
            self.spark.sql(f"MSCK REPAIR TABLE {self.sql_name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.sql_name)

    def create(self, schema: StructType, location: str | None = None) -> None:
        """Create the table if it does not exist, as an external table if ``location`` is given."""
        if self.exists():
            return
        self._forget_details()
        if database := self.name.rpartition(".")[0]:
            ensure_database(self.spark, database, self.database_location)
        clauses = [
            f"({schema.toNullable().toDDL()})",
            f"USING {sql_name(self._new_format)}",
        ]
        if self.partition_column:
            clauses.append(f"PARTITIONED BY ({sql_name(self.partition_column)})")
        if location:
            clauses.append(
                f"LOCATION {to_sql_literal(files.qualify_path(self.spark, location))}"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} {' '.join(clauses)}"
        )

    def register_external(self, schema: StructType, location: str) -> None:
        """Register ``location`` as an external table, replacing any existing table with this name.

        No data files at ``location`` are copied or deleted.
        """
        self._forget_details()
        if self.exists() and self.is_managed():
            if f"{files.qualify_path(self.spark, location)}/".startswith(
                f"{self.location}/"
            ):
                raise ValueError(
                    f"{location} would go with the managed table {self.name}"
                )
        self.drop()
        self.create(schema, location)
        self.refresh()

    def drop(self) -> None:
        """Drop the table from the catalog. An external table's files are left in place."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name}")
        self._forget_details()

    def renamed(self, name: str) -> "CatalogTable":
        """Rename the table within its database and return the renamed table."""
        self._alter(f"RENAME TO {sql_name(name)}")
        renamed_table = CatalogTable(
            self.spark, name, self.partition_column, self.database_location
        )
        # The directory has moved, but the catalog's partition locations may still point to the old one.
        renamed_table.sync_partitions()
        return renamed_table

    def clear(self) -> None:
        """Take all rows out of a managed table, also one that a stream wrote. The history goes on."""
        if not self.exists():
            return
        if not self.is_managed():
            raise ValueError(
                f"{self.name} is external; only a managed table can be cleared"
            )
        schema = self.schema()
        with self._made_anew(schema):
            empty_result = WriteResult(0, set(), schema)
        # Leave the row count unknown, because appends by a streaming file sink are not recorded.
        self._finish("CLEAR", "overwrite", empty_result, table_rows=None, changed=None)

    def widen(self, schema: StructType) -> None:
        self.create(schema)
        if new_fields := self._new_fields(schema):
            self._alter(f"ADD COLUMNS ({StructType(new_fields).toDDL()})")
            self.history.record(
                "ADD COLUMNS", "alter", 0, self._recorded_size(), self.schema()
            )

    def is_managed(self) -> bool:
        """Return whether the table is managed, meaning that dropping it deletes its files."""
        return self._details["type"] == "MANAGED"

    def require_managed(self) -> None:
        """Raise if the table is external: dropped partitions keep their files, so rows would reappear."""
        if not self.is_managed():
            raise ValueError(
                f"{self.name} is external; only a managed table can lose partitions"
            )
        self._require_no_sink_log()

    def auto_manifest(self) -> bool:
        property_value = self._details.get("table_properties", {}).get(
            AUTO_MANIFEST_PROPERTY
        )
        return property_value == "true" or super().auto_manifest()

    def set_auto_manifest(self, enabled: bool) -> None:
        """Persist the setting in the history and as a catalog table property."""
        super().set_auto_manifest(enabled)
        self._set_manifest_property(enabled)

    def _set_manifest_property(self, enabled: bool) -> None:
        self._alter(
            f"SET TBLPROPERTIES ('{AUTO_MANIFEST_PROPERTY}' = '{str(enabled).lower()}')"
        )

    def partition_keys(self) -> set[PartitionValue]:
        """Return the partition values registered in the catalog, without listing or reading files."""
        is_integral = isinstance(
            self.schema()[self.partition_column].dataType, IntegralType
        )
        parse = int if is_integral else unquote
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.sql_name}").collect()
        values = [row.partition.partition("=")[2] for row in partition_rows]
        return {None if value == NULL_PARTITION else parse(value) for value in values}

    def drop_partitions(
        self,
        partition_values: Iterable[PartitionValue],
        operation: str = "DROP PARTITIONS",
    ) -> None:
        """Drop the given partitions from the catalog and delete their files."""
        self.require_managed()
        if partition_values := set(partition_values):
            self._drop_partitions(partition_values)
            empty_result = WriteResult(0, set(), self.schema())
            self._finish(
                operation, "alter", empty_result, table_rows=None, changed=None
            )

    def rewrite_partitions(
        self,
        partition_values: Iterable[PartitionValue],
        df: DataFrame,
        operation: str,
        table_rows: int | None = None,
    ) -> WriteResult:
        """Overwrite the given partitions with ``df``, dropping any that end up empty.

        External tables cannot drop partitions, so for them that case raises before anything is written.
        Rows are written without a shuffle, so the caller must rebalance them if needed.
        Pass ``table_rows`` to record the table's resulting row count in the history, if it is known.
        """
        partition_values = set(partition_values)
        if not self.is_managed() and partition_values - get_partition_values(
            df, self.partition_column
        ):
            self.require_managed()
        result = self._write(
            self._conform(df),
            "overwrite",
            self._rewriting(DYNAMIC_OVERWRITE_OPTIONS),
            regroup=False,
        )
        empty_partitions = partition_values - result.keys
        self._drop_partitions(empty_partitions)
        self._finish(
            operation,
            "replace",
            result,
            table_rows,
            None if empty_partitions else result.keys,
        )
        return result

    def _replace_all(self, df: DataFrame, regroup: bool) -> WriteResult:
        self.create(df.schema)
        if not self.is_managed():
            return super()._replace_all(self._conform(df), regroup)
        schema_matches = dict(df.dtypes) == dict(self.read().dtypes)
        if (
            not schema_matches
            or self.stored_partition_column() != self.partition_column
        ):
            return self._recreate(df, regroup)
        if not self.partition_column:
            return super()._replace_all(df, regroup)
        # Dynamic overwrite keeps the old rows readable during the write, and intact if the job fails.
        self.sync_partitions()
        old_partitions = self.partition_keys()
        result = self._write(
            df, "overwrite", self._rewriting(DYNAMIC_OVERWRITE_OPTIONS), regroup
        )
        self._drop_partitions(old_partitions - result.keys)
        return result

    def _recreate(self, df: DataFrame, regroup: bool) -> WriteResult:
        options = self._rewriting(STATIC_OVERWRITE_OPTIONS)
        # Materialize the rows first so that a failure computing them does not destroy the existing table.
        with ScratchDir(self.spark) as scratch:
            staged_df = scratch.keep(df)
            with self._made_anew(staged_df.schema):
                return self._write(staged_df, "overwrite", options, regroup)

    @contextmanager
    def _made_anew(self, schema: StructType) -> Iterator[None]:
        """Recreate the table empty, with the same format and settings. Restore its history on exit."""
        auto_manifest, self._new_format = self.auto_manifest(), self.file_format
        with self.history.preserved():
            self.drop()
            self.create(schema)
            self._set_manifest_property(auto_manifest)
            yield

    def _store(self, df: DataFrame, mode: str, options: Mapping[str, str]) -> None:
        self.create(df.schema)
        self._forget_details()
        if self.stored_partition_column() != self.partition_column:
            raise ValueError(
                f"{self.name} is not partitioned by {self.partition_column}"
            )
        insert_mode = "INTO" if mode == "append" else "OVERWRITE"
        options_sql = ", ".join(
            f"'{key}' = '{value}'" for key, value in options.items()
        )
        insert_sql = f"INSERT {insert_mode} {self.sql_name} WITH ({options_sql}) BY NAME SELECT * FROM {{rows}}"
        # Streaming micro-batches run in a separate session with its own file listing cache.
        df.sparkSession.sql(insert_sql, rows=df)
        self.spark.catalog.refreshTable(self.sql_name)

    def _drop_partitions(self, partition_values: set[PartitionValue]) -> None:
        column = sql_name(self.partition_column)
        if specs := [
            f"PARTITION ({column} = {to_sql_literal(value)})"
            for value in partition_values
        ]:
            self._alter(f"DROP IF EXISTS {', '.join(specs)} PURGE")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql_name} {clause}")
        self._forget_details()

    def _forget_details(self) -> None:
        vars(self).pop("_details", None)

    @cached_property
    def _details(self) -> dict:
        """Cached catalog metadata, invalidated on each write and after each DDL change."""
        [row] = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.sql_name} AS JSON"
        ).collect()
        return json.loads(row[0])


def ensure_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create the database if it does not exist. An existing database keeps its location."""
    location_clause = (
        f" LOCATION {to_sql_literal(files.qualify_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {sql_name(name)}{location_clause}")
