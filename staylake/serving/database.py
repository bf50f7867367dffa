"""Relational database access over JDBC.

Executors write all rows to a staging table in parallel. The Spark driver's connection only issues SQL
statements, and a single transaction then publishes the whole batch atomically.
"""

import logging
import re
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from staylake import files
from staylake.jvm import get_java_class
from staylake.serving.dialects import format_column_definitions, get_dialect

MAX_STAGING_ATTEMPTS = 3
JDBC_BATCH_SIZE = 10_000

_log = logging.getLogger(__name__)


def qualify_table_name(schema: str, table: str) -> str:
    """Return ``schema.table``. Names go into SQL unquoted, so only plain lowercase identifiers are allowed."""
    for name in (schema, table):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"not a plain lower-case SQL name: {name!r}")
    return f"{schema}.{table}"


@contextmanager
def _log_duration(purpose: str) -> Iterator[None]:
    start_time = time.monotonic()
    yield
    _log.info("%d ms to %s", round(1000 * (time.monotonic() - start_time)), purpose)


class Transaction:
    """Runs statements on a single connection, to be committed atomically."""

    def __init__(self, connection: JavaObject):
        self._connection = connection
        self._statement = connection.createStatement()

    def execute(self, *statements: str) -> None:
        """Execute the statements and discard their results."""
        for statement in statements:
            self._statement.execute(statement)

    def numbers(self, query: str) -> list[int]:
        """Return the first column of a small query result as integers, skipping nulls."""
        values = _fetch_column(self._statement.executeQuery(query), 1)
        return [int(value) for value in values if value is not None]

    def ensure_schema(self, schema: str) -> bool:
        """Create the schema if it does not exist, and return whether it was created."""
        if is_missing := self._stored_name(schema) is None:
            self.execute(f"CREATE SCHEMA {schema}")
        return is_missing

    def indexed_columns(self, table: str) -> set[str]:
        """Return the columns that are part of any index on ``table``, given as ``schema.table``."""
        metadata = self._connection.getMetaData()
        schema, _, table_name = (
            table.upper() if metadata.storesUpperCaseIdentifiers() else table
        ).partition(".")
        result_set = metadata.getIndexInfo(None, schema, table_name, False, True)
        return {
            column.lower()
            for column in _fetch_column(result_set, "COLUMN_NAME")
            if column
        }

    def tables(self, schema: str) -> set[str]:
        """Return the qualified names of the tables and views in ``schema``."""
        if (stored_schema := self._stored_name(schema)) is None:
            return set()
        result_set = self._connection.getMetaData().getTables(
            None, stored_schema, "%", None
        )
        return {
            f"{schema}.{name.lower()}"
            for name in _fetch_column(result_set, "TABLE_NAME")
        }

    def _stored_name(self, schema: str) -> str | None:
        schema_names = _fetch_column(
            self._connection.getMetaData().getSchemas(), "TABLE_SCHEM"
        )
        return next((name for name in schema_names if name.lower() == schema), None)


def _fetch_column(result_set: JavaObject, column: int | str) -> list[str | None]:
    values = []
    while result_set.next():
        values.append(result_set.getString(column))
    result_set.close()
    return values


class Database:
    """A database at a JDBC ``url``, with connection ``properties`` such as the user and password.

    Spark opens at most ``connections`` concurrent connections to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.dialect = get_dialect(url)
        self.properties = {**self.dialect.connection_properties, **(properties or {})}
        self.connections = connections
        for key, value in self.dialect.jvm_properties.items():
            get_java_class(spark, "java.lang.System").getProperties().putIfAbsent(
                key, value
            )

    @classmethod
    def embedded(cls, spark: SparkSession, directory: str) -> "Database":
        """Return a Derby database embedded in the driver JVM. Executors in other processes cannot connect to it."""
        location = files.qualify_path(spark, directory)
        is_local_mode = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
        if not (is_local_mode and location.startswith("file:")):
            raise ValueError(
                "an embedded database needs a local session and folder; name a JDBC URL"
            )
        path = location.removeprefix("file:")
        jvm_properties = get_java_class(spark, "java.lang.System").getProperties()
        jvm_properties.putIfAbsent("derby.stream.error.file", f"{path}.log")
        return cls(spark, f"jdbc:derby:{path};create=true")

    @contextmanager
    def transaction(self, purpose: str = "run statements") -> Iterator[Transaction]:
        """Open a transaction that commits on exit and logs its latency. On error, roll back and re-raise."""
        properties = get_java_class(self.spark, "java.util.Properties")()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        driver_manager = get_java_class(self.spark, "java.sql.DriverManager")
        connection = driver_manager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            with _log_duration(purpose):
                yield Transaction(connection)
                connection.commit()
        finally:
            if not connection.isClosed():
                connection.rollback()
                connection.close()

    def stage(
        self, df: DataFrame, row_count: int, table: str, columns: Mapping[str, str]
    ) -> None:
        """Recreate the staging ``table`` from ``df`` and verify that it holds exactly ``row_count`` rows.

        Each task commits independently, so a task that is lost just after its commit and then retried
        writes duplicate rows. The row count check detects this, and the table is then reloaded.
        """
        schema = table.partition(".")[0]
        for _ in range(MAX_STAGING_ATTEMPTS):
            with self.transaction("create the staging table") as transaction:
                if table in transaction.tables(schema):
                    transaction.execute(f"DROP TABLE {table}")
                table_type = self.dialect.staging_table
                transaction.execute(
                    f"CREATE {table_type} {table} ({format_column_definitions(columns)})"
                )
            with _log_duration(f"stage {row_count} rows"):
                self._insert(df.select(*columns), table)
            with self.transaction("count the staged rows") as transaction:
                [staged_count] = transaction.numbers(f"SELECT COUNT(*) FROM {table}")
            if staged_count == row_count:
                return
            _log.warning(
                "%s holds %d rows instead of %d", table, staged_count, row_count
            )
        raise RuntimeError(f"could not stage exactly {row_count} rows in {table}")

    def read(self, table: str, where: str = "1 = 1") -> DataFrame:
        """Read the revenue rows of ``table`` in parallel.

        The read is partitioned by day of month. With date ranges, a few outlier years would skew all
        other rows into a single task.
        """
        day_of_month_sql = self.dialect.day_of_month.format("booking_date")
        df = self.spark.read.jdbc(
            self.url,
            f"(SELECT t.*, {day_of_month_sql} AS day_of_month FROM {table} t WHERE {where}) shared_out",
            column="day_of_month",
            lowerBound=0,
            upperBound=32,
            numPartitions=min(self.connections, 32),
            properties=self.properties | {"fetchsize": str(JDBC_BATCH_SIZE)},
        )
        return self.dialect.decode(
            df.toDF(*map(str.lower, df.columns)).drop("day_of_month")
        )

    def _insert(self, df: DataFrame, table: str) -> None:
        writer = df.write.options(
            batchsize=JDBC_BATCH_SIZE, numPartitions=self.connections
        )
        writer.jdbc(self.url, table, "append", self.properties)
