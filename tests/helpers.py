"""Helpers for building test inputs and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from staylake.tables import Table
from tests.extracts import TABLE_SCHEMAS, make_arrow_table, make_line_records


def make_df(table_name: str, *rows: dict) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(table_name, list(rows))
    )


def bookings(*rows: dict) -> DataFrame:
    return make_df("bookings", *rows)


def changes(*rows: dict) -> DataFrame:
    return make_df("booking_changes", *rows)


def make_lines_df(lines_by_file: dict[int, list[str]]) -> DataFrame:
    return make_df("booking_lines", *make_line_records(lines_by_file))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def collect_travel_codes(df: DataFrame) -> list[int]:
    return sorted(row.travel_code for row in df.select("travel_code").collect())


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def list_stored_files(table: Table, partition_value: object = "*") -> set[Path]:
    """List the data files on disk for one partition, or for all partitions by default."""
    return set(
        to_local_path(table.location).glob(
            f"{table.partition_column}={partition_value}/*.parquet"
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffles_into(table: Table):
    """Yield a list that records the number of shuffles in the plan of each write to ``table``."""
    shuffle_counts, original_store = [], table._store

    def store_spy(df, *args):
        shuffle_counts.append(get_physical_plan(df).count("- Exchange "))
        original_store(df, *args)

    with mock.patch.object(table, "_store", store_spy):
        yield shuffle_counts


class InjectedFailure(Exception):
    """An exception raised deliberately to simulate a failure."""


@contextmanager
def outage(owner: object, method: str, after: bool = True):
    """Inject a failure into ``method`` and assert that the block raises it.

    The original method runs first if ``after`` is true and is skipped otherwise.
    """
    original_method = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if after:
            original_method(*args, **kwargs)
        raise InjectedFailure("simulated outage")

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="simulated outage"
    ):
        yield


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against an extract and any additional ``tables``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        assert all(map(_values_equal, actual_row.values(), expected_row.values())), (
            actual_row,
            expected_row,
        )


def _sort_rows(arrow_table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.string()
            if data_type in (pa.large_string(), pa.string_view())
            else data_type
        )

    arrow_table = arrow_table.cast(
        pa.schema(
            [(field.name, normalize_type(field.type)) for field in arrow_table.schema]
        )
    )
    sort_fields = sorted(
        arrow_table.schema, key=lambda field: field.type == pa.float64()
    )
    return arrow_table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-7)
    return ours == theirs
