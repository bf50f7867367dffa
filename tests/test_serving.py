"""Test the serving database (on embedded Derby) and its SQL dialects."""

import math
import time

import duckdb
import pytest
from pyspark.sql.functions import unix_millis
from staylake.plans.revenue import SERVING_REVENUE_SQL
from staylake.plans.streams import SERVED_BOOKINGS_SQL
from staylake.serving.database import Database, qualify_table_name
from staylake.serving.dialects import PostgreSql, format_column_definitions
from staylake.serving.snapshot_table import SnapshotTable
from tests.helpers import collect_multiset, bookings, make_df

NEW_YEAR, DAY = 1_640_995_200_000, 86_400_000


@pytest.fixture
def lake(spark, namespace):
    return SnapshotTable(spark, f"{namespace}.snapshots")


def figures(totals_by_hotel: dict):
    rows = (
        {"hotel_name": name, "total": total} for name, total in totals_by_hotel.items()
    )
    return make_df("revenue_snapshots", *rows).drop("update_ms")


def collect_update_times_and_totals(df):
    return collect_multiset(df, unix_millis("update_time") - NEW_YEAR, "total")


def test_failed_transaction_is_rolled_back(database, namespace):
    with pytest.raises(
        Exception, match="Syntax error"
    ), database.transaction() as transaction:
        transaction.execute(
            f"CREATE TABLE {namespace}.half (n INTEGER)", "not a statement"
        )
    with database.transaction() as transaction:
        assert transaction.tables(namespace) == set()


def test_postgresql_partitions_cover_calendar_days():
    assert PostgreSql().change_partitions("s.t", {20211226}, {20211231}) == [
        "CREATE TABLE s.t_20211231 PARTITION OF s.t "
        "FOR VALUES FROM ('2021-12-31T00:00:00+00:00') TO ('2022-01-01T00:00:00+00:00')",
        "DROP TABLE s.t_20211226",
    ]


def test_postgresql_upsert_runs_on_syntax_compatible_duckdb():
    dialect = PostgreSql()
    key_columns = ["hotel_name", "booking_date"]
    column_defs = format_column_definitions(dialect.revenue_columns())
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE figures ({column_defs}, PRIMARY KEY ({', '.join(key_columns)}))"
        )
        for names, total in ((["Inn", "Lodge"], 1), (["Inn"], 2)):
            source_sql = f"SELECT unnest({names}) hotel_name, DATE '2021-01-05' booking_date, {total} total"
            connection.execute(f"CREATE OR REPLACE TABLE staged AS {source_sql}")
            connection.execute(
                dialect.upsert("figures", "staged", key_columns, ["total"])
            )
        day_expr = dialect.day_of_month.format("booking_date")
        stored_rows = connection.sql(
            f"SELECT hotel_name, {day_expr}, total FROM figures ORDER BY 1"
        ).fetchall()
    assert stored_rows == [("Inn", 5, 2), ("Lodge", 5, 1)]


def test_rejects_invalid_table_names_and_jdbc_urls(spark):
    with pytest.raises(ValueError):
        qualify_table_name("serving", "two words")
    with pytest.raises(ValueError):
        Database(spark, "jdbc:unknown:")
