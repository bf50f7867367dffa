"""Plans that publish table metadata: catalog entries, manifests and write history."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from staylake.operators.joins import left_join
from staylake.operators.revenue import compute_partition_totals
from staylake.plans.shared_sql import SUM_TOTAL_SQL
from staylake.plans.workspace import (
    LAST_HISTORICAL_LOAD,
    Workspace,
    split_by_load,
    split_historical_and_new,
)
from staylake.schemas import BOOKING_COLUMNS, BOOKING_SCHEMA
from staylake.tables import Table
from staylake.tables.manifest import (
    read_manifest,
    read_through_manifest,
    write_manifest,
)
from staylake.tables.partitions import get_partition_values, build_partition_filter
from staylake.tables.rewrites import compact


def _count_rows_per_day(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("day_key").agg(count("*").alias(count_column))


ROWS_PER_STAGE_SQL = f"""
SELECT stage, day_key, count(*) AS row_count
FROM (SELECT *, unnest(['registered', 'refreshed', 'reregistered']) AS stage FROM bookings)
WHERE stage <> 'registered' OR load_no <= {LAST_HISTORICAL_LOAD}
GROUP BY stage, day_key
"""


def register_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register an existing bookings folder as an external table, without copying or deleting files.

    Partitions added by other writers are not visible until the table is refreshed. Returns the row
    count per day at each ``stage``: registered, refreshed after more loads, and re-registered.
    """
    with Workspace(spark, data_dir) as workspace:
        path_table = workspace.folder("bookings")
        catalog_table = workspace.table("bookings")
        historical_df, new_df = (
            df.select(BOOKING_COLUMNS)
            for df in split_historical_and_new(workspace.extract("bookings"))
        )

        def count_visible_rows(stage: str) -> DataFrame:
            counts_df = workspace.keep(
                _count_rows_per_day(catalog_table.read(), "row_count")
            )
            return counts_df.select(lit(stage).alias("stage"), "*")

        path_table.append(historical_df)
        catalog_table.register_external(BOOKING_SCHEMA, path_table.location)
        registered_df = count_visible_rows("registered")
        path_table.append(new_df)
        catalog_table.refresh()
        refreshed_df = count_visible_rows("refreshed")
        catalog_table.drop()
        catalog_table.register_external(BOOKING_SCHEMA, path_table.location)
        return registered_df.union(refreshed_df).union(
            count_visible_rows("reregistered")
        )


# Omits file counts, which depend on how Spark distributes a write across tasks.
DAY_TOTALS_SQL = f"SELECT day_key, count(*) AS row_count, {SUM_TOTAL_SQL} AS total FROM bookings GROUP BY ALL"


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest of each partition's data files so engines like Trino can read the table without Spark.

    Returns the number of manifest files per day, with the row count and revenue read from only those files.
    """
    with Workspace(spark, data_dir) as workspace:
        table = workspace.holding_bookings(workspace.folder("bookings"))
        write_manifest(table)
        totals_df = compute_partition_totals(read_through_manifest(table), "day_key")
        return left_join(
            _count_rows_per_day(read_manifest(table), "file_count"),
            totals_df,
            ["day_key"],
        )


MANIFEST_COVERAGE_SQL = f"""
SELECT auto_refresh, day_key, count(*) AS table_rows,
       count(*) FILTER (auto_refresh OR load_no <= {LAST_HISTORICAL_LOAD}) AS manifest_rows
FROM (SELECT *, unnest([true, false]) AS auto_refresh FROM bookings)
GROUP BY auto_refresh, day_key
"""


def auto_manifest_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare manifest coverage with and without the auto-refresh table property.

    Two tables receive the same append; the one without the property is left with a stale manifest.
    Returns the table's row count and the row count covered by its manifest, per table and day.
    """
    with Workspace(spark, data_dir) as workspace:
        historical_df, new_df = (
            df.select(BOOKING_COLUMNS)
            for df in split_historical_and_new(workspace.extract("bookings"))
        )

        def measure_coverage(table_name: str, auto_refresh: bool) -> DataFrame:
            table = workspace.table(table_name)
            table.append(historical_df)
            table.set_auto_manifest(auto_refresh)
            if not auto_refresh:
                write_manifest(table)
            table.append(new_df)
            manifest_counts_df = _count_rows_per_day(
                read_through_manifest(table), "manifest_rows"
            )
            coverage_df = left_join(
                _count_rows_per_day(table.read(), "table_rows"),
                manifest_counts_df,
                ["day_key"],
            )
            return coverage_df.fillna({"manifest_rows": 0}).select(
                lit(auto_refresh).alias("auto_refresh"), "*"
            )

        return measure_coverage("refreshed", True).union(
            measure_coverage("unrefreshed", False)
        )


# Omits the wall-clock timestamp of each write.
WRITE_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY load_no) - 1 AS version, 'WRITE' AS operation,
       CASE WHEN version = 0 THEN 'overwrite' ELSE 'append' END AS write_mode, num_rows,
       (sum(num_rows) OVER (ORDER BY load_no))::BIGINT AS table_rows
FROM (SELECT load_no, count(*) AS num_rows FROM bookings GROUP BY load_no)
"""


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bookings one load at a time and return the table's write history, newest first.

    The history is stored with the table and records when it changed and by how much. Returns one row
    per write: its version, timestamp, mode, rows written and the resulting table row count.
    """
    with Workspace(spark, data_dir) as workspace:
        table = workspace.folder("bookings")
        for load_df in split_by_load(workspace.extract("bookings")):
            write_fn = table.append if table.exists() else table.overwrite
            write_fn(load_df.select(BOOKING_COLUMNS))
        return table.history.read()


# The overwrite stage of maintain_published_folder keeps only partitions after this day.
_LAST_DROPPED_DAY = 20210101

PUBLISHED_TOTALS_SQL = f"""
SELECT stage, day_key, count(*) AS row_count, {SUM_TOTAL_SQL} AS total
FROM (SELECT *, unnest(['append', 'reload', 'compact', 'overwrite', 'refill']) AS stage FROM bookings)
WHERE CASE stage WHEN 'append' THEN load_no <= {LAST_HISTORICAL_LOAD + 1}
                 WHEN 'overwrite' THEN day_key > {_LAST_DROPPED_DAY} ELSE true END
GROUP BY stage, day_key
"""


def maintain_published_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each type of write against a published folder, using writers that know only its path.

    The stages append a load, replace the partitions touched by newer loads, compact, overwrite with
    fewer partitions and columns, and backfill the dropped partitions. Each writer reads the
    auto-refresh setting from the table location and regenerates the manifest. Returns the row count
    and revenue read through the manifest, per ``stage`` and day.
    """
    with Workspace(spark, data_dir) as workspace:
        bookings_df = workspace.extract("bookings")
        load_no = col("load_no")
        reload_filter = build_partition_filter(
            "day_key",
            get_partition_values(
                bookings_df.filter(load_no > LAST_HISTORICAL_LOAD + 1), "day_key"
            ),
        )
        is_recent = coalesce(col("day_key") > _LAST_DROPPED_DAY, lit(False))

        def filter_bookings(condition: Column) -> DataFrame:
            return bookings_df.filter(condition).select(BOOKING_COLUMNS)

        def run_stage(stage: str, write_fn: Callable[[Table], object]) -> DataFrame:
            write_fn(target_table := workspace.folder("bookings"))
            totals_df = compute_partition_totals(
                read_through_manifest(target_table), "day_key"
            )
            return workspace.keep(totals_df.select(lit(stage).alias("stage"), "*"))

        path_table = workspace.folder("bookings")
        catalog_table = workspace.table("bookings")
        path_table.append(filter_bookings(load_no <= LAST_HISTORICAL_LOAD))
        catalog_table.register_external(BOOKING_SCHEMA, path_table.location)
        catalog_table.set_auto_manifest(True)
        stage_dfs = [
            run_stage(
                "append",
                lambda table: table.append(
                    filter_bookings(load_no == LAST_HISTORICAL_LOAD + 1)
                ),
            ),
            run_stage(
                "reload",
                lambda table: table.replace_partitions(filter_bookings(reload_filter)),
            ),
            run_stage("compact", compact),
            run_stage(
                "overwrite",
                lambda table: table.overwrite(filter_bookings(is_recent).drop("price")),
            ),
            run_stage(
                "refill",
                lambda table: table.append(filter_bookings(~is_recent).drop("price")),
            ),
        ]
        return reduce(DataFrame.union, stage_dfs)
