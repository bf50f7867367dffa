"""The isolated directory, catalog database and serving database in which a plan runs."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from staylake import files
from staylake.schemas import BOOKING_COLUMNS
from staylake.scratch import ScratchDir
from staylake.serving.database import Database
from staylake.serving.snapshot_table import SnapshotTable
from staylake.session import get_job_defaults, settings
from staylake.sources.scans import has_rows, read_extract
from staylake.streaming.subscription import Source, Subscription
from staylake.tables import CatalogTable, FolderTable, Table, ensure_database
from staylake.tables.partitions import PARQUET

JDBC_URL_CONF = "spark.staylake.jdbc.url"

# Plans that need both historical and new data treat loads up to and including this one as historical.
LAST_HISTORICAL_LOAD = 5


def split_historical_and_new(bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the bookings into historical and new loads at ``LAST_HISTORICAL_LOAD``."""
    is_historical = col("load_no") <= LAST_HISTORICAL_LOAD
    return bookings.filter(is_historical), bookings.filter(~is_historical)


def split_at_midpoint(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` in two at the midpoint of the range of an increasing, non-null ``column``."""
    min_value, max_value = df.agg(
        zeroifnull(F.min(column)), zeroifnull(F.max(column))
    ).first()
    in_lower_half = col(column) <= (min_value + max_value) // 2
    return df.filter(in_lower_half), df.filter(~in_lower_half)


def split_by_load(bookings: DataFrame) -> list[DataFrame]:
    """Split the bookings into one DataFrame per load, in load order."""
    load_numbers = sorted(
        row.load_no for row in bookings.select("load_no").distinct().collect()
    )
    return [bookings.filter(col("load_no") == load_no) for load_no in load_numbers]


class Workspace:
    """A plan's working area under the cluster's checkpoint directory, retained until the application ends.

    The library's default session settings apply inside its ``with`` block.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir
        self._scratch = ScratchDir(spark)
        self._settings = ExitStack()
        self.name = self._scratch.name

    def __enter__(self) -> Self:
        self._settings.enter_context(settings(self.spark, get_job_defaults(self.spark)))
        return self

    def __exit__(self, *_) -> None:
        self._settings.close()

    def extract(self, name: str) -> DataFrame:
        """Read a table from the source extract."""
        return read_extract(self.spark, self._data_dir, name)

    def path(self, *parts: str) -> str:
        """Return a path inside the workspace."""
        return files.join(self._scratch.location, *parts)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` so that later changes to its sources do not affect it."""
        return self._scratch.keep(df)

    def result(self, table: CatalogTable) -> DataFrame:
        """Return the table as a DataFrame to be evaluated after the ``with`` block.

        Spark caches a catalog table's file listing, so the listing is triggered now: under Spark's
        default settings it would launch one task per day partition.
        """
        df = table.read()
        has_rows(df)
        return df

    def table(
        self,
        name: str,
        partition_column: str | None = "day_key",
        file_format: str = PARQUET,
    ) -> CatalogTable:
        """A managed table in the workspace's catalog database. Its first write creates it."""
        name = f"{self.name}.{name}"
        location = self.path("warehouse.db")
        return CatalogTable(self.spark, name, partition_column, location, file_format)

    def snapshot_table(self, name: str) -> SnapshotTable:
        """Return a snapshot table in the workspace's catalog database."""
        ensure_database(self.spark, self.name, self.path("warehouse.db"))
        return SnapshotTable(self.spark, f"{self.name}.{name}")

    def folder(
        self, name: str, partition_column: str | None = "day_key"
    ) -> FolderTable:
        """Return a path-based table in the workspace that is not registered in a catalog."""
        return FolderTable(self.spark, self.path(name), partition_column)

    def holding_bookings[T: Table](self, table: T) -> T:
        """Append all bookings from the extract to ``table`` and return it."""
        table.append(self.extract("bookings").select(BOOKING_COLUMNS))
        return table

    def subscribe(self, source: Source, name: str, **options) -> Subscription:
        """Subscribe to ``source`` with the checkpoint ``name``. Reusing a name resumes from its checkpoint."""
        return Subscription(source, self.path("checkpoints", name), **options)

    def arrivals(self, batches: Iterable[DataFrame]) -> Iterator[Subscription]:
        """Append each batch to one source table, yielding a subscription with the same checkpoint after each."""
        source = self.table("arrivals", partition_column=None)
        for batch_df in batches:
            source.append(batch_df)
            yield self.subscribe(source, "arrivals")

    def two_arrivals(
        self, bookings: DataFrame, columns: Sequence[str]
    ) -> Iterator[Subscription]:
        """Return :meth:`arrivals` for the historical and then the new bookings, projected to ``columns``."""
        return self.arrivals(
            batch_df.select(*columns) for batch_df in split_historical_and_new(bookings)
        )

    @cached_property
    def database(self) -> Database:
        """The database configured by ``spark.staylake.jdbc.url``, or an embedded one if that is unset."""
        url = self.spark.conf.get(JDBC_URL_CONF, None)
        return (
            Database(self.spark, url)
            if url
            else Database.embedded(self.spark, self.path("db"))
        )
