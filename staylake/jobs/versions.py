"""Booking version history (SCD Type 2): every version of each booking with its validity period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from staylake import files
from staylake.functions.instants import epoch_millis
from staylake.operators.bookings import filter_not_null
from staylake.operators.changes import (
    CODE_BUCKET,
    CODE_BUCKETS,
    DELETE,
    UPSERT,
    filter_by_change_type,
    with_code_bucket,
)
from staylake.operators.joins import semi_join_codes, lookup_join
from staylake.schemas import RAW_COLUMNS
from staylake.scratch import ScratchDir
from staylake.tables import Table
from staylake.tables.partitions import get_partition_values

VERSION_COLUMNS = [*RAW_COLUMNS, "version", "valid_from_ms", "valid_to_ms", "ended_by"]

_KEY_COLUMNS = ["travel_code"]
_ORDER_COLUMNS = ["valid_from_ms", "change_id"]


class VersionHistory:
    """Maintains booking versions in ``table``, which must be partitioned by ``code_bucket``.

    Cancellations are also stored, as tombstone rows with a null version, because a late-arriving
    correction may turn out to be the version that a cancellation closed. The result is therefore
    independent of how changes are batched and of the order in which the batches arrive.
    """

    def __init__(self, table: Table):
        if table.partition_column != CODE_BUCKET:
            raise ValueError(f"{table.address} has to be partitioned by {CODE_BUCKET}")
        self.table = table

    def is_started(self) -> bool:
        """Return whether the table has been initialized with the original bookings."""
        return self.table.exists() and files.exists(
            self.table.spark, self._bucket_file()
        )

    def start(self, bookings: DataFrame, num_buckets: int = CODE_BUCKETS) -> None:
        """Write each booking as an open version 0. Use one bucket per few million bookings."""
        if self.is_started():
            raise ValueError(f"{self.table.address} holds a history already")
        null_bigint = lit(None).cast("bigint")
        null_string = lit(None).cast("string")
        initial_df = bookings.select(RAW_COLUMNS).withColumns(
            {"version": lit(0).cast("bigint")}
            | dict.fromkeys(["valid_from_ms", "valid_to_ms", "change_id"], null_bigint)
            | dict.fromkeys(["ended_by", "change_type"], null_string)
        )
        self.table.overwrite(with_code_bucket(initial_df, num_buckets))
        files.create_text_file(self.table.spark, self._bucket_file(), str(num_buckets))

    def apply(self, changes: DataFrame) -> int:
        """Merge a batch of changes and return how many were new. Only affected buckets are rewritten."""
        num_buckets = int(files.read_text(self.table.spark, self._bucket_file()))
        self.table.refresh()
        with ScratchDir(self.table.spark) as scratch:
            incoming_df = scratch.keep(
                with_code_bucket(_to_change_events(changes), num_buckets)
            )
            applied_df = filter_not_null(
                self.table.read_partitions(
                    get_partition_values(incoming_df, CODE_BUCKET)
                ),
                "change_id",
            )
            new_df, new_count = scratch.keep_counted(
                incoming_df.join(applied_df, "change_id", "left_anti")
            )
            if new_count:
                self._fit_in(new_df, scratch)
            return new_count

    def read(self) -> DataFrame:
        """Return one row per version. ``ended_by`` is the change type that closed it, or null if it is open."""
        return filter_not_null(self.table.read(), "version").select(VERSION_COLUMNS)

    def _fit_in(self, new_df: DataFrame, scratch: ScratchDir) -> None:
        existing_df = self.table.read_partitions(
            get_partition_values(new_df, CODE_BUCKET)
        )
        keys_df = scratch.keep(new_df.select(_KEY_COLUMNS).distinct())
        affected_df = semi_join_codes(existing_df, keys_df)
        events_df = (
            filter_not_null(affected_df, "change_id")
            .select(new_df.columns)
            .union(new_df)
        )
        partitioned_df = scratch.keep(
            events_df.repartitionByRange(*_KEY_COLUMNS, *_ORDER_COLUMNS).withColumn(
                "slice", spark_partition_id()
            )
        )
        first_changes_df = scratch.keep(
            partitioned_df.groupBy(_KEY_COLUMNS).agg(
                F.min(struct(*_ORDER_COLUMNS, "change_type")).alias("next")
            )
        )
        initial_df = lookup_join(
            affected_df.filter(col("version") == 0), first_changes_df, _KEY_COLUMNS
        )
        end_columns = {
            "valid_to_ms": col("next.valid_from_ms"),
            "ended_by": col("next.change_type"),
        }
        result_df = lookup_join(existing_df, keys_df, _KEY_COLUMNS, "left_anti")
        for versions_df in (initial_df, _sequence_changes(partitioned_df)):
            result_df = result_df.unionByName(
                versions_df.withColumns(end_columns).select(existing_df.columns)
            )
        self.table.replace_partitions(result_df, "VERSIONS")

    def _bucket_file(self) -> str:
        return files.join(self.table.location, "_code_buckets")


def _to_change_events(changes: DataFrame) -> DataFrame:
    valid_df = filter_not_null(
        filter_by_change_type(changes, UPSERT, DELETE), "travel_code"
    )
    valid_from = epoch_millis(col("sent_epoch")).alias("valid_from_ms")
    return valid_df.select(
        "change_id", "change_type", valid_from, *RAW_COLUMNS
    ).dropDuplicates(["change_id"])


def _sequence_changes(partitioned_df: DataFrame) -> DataFrame:
    """Add the ``next`` change for the same travel code and, for upserts, the ``version`` number.

    A skewed key can span several range partitions (``slice``). Each is sorted independently, then
    joined to a one-row summary with the number of preceding upserts and the first change after it.
    """
    slice_keys = [*_KEY_COLUMNS, "slice"]
    is_upsert = col("change_type") == UPSERT
    change = struct(*_ORDER_COLUMNS, "change_type")
    key_window = Window.partitionBy(_KEY_COLUMNS).orderBy("slice")
    slice_window = Window.partitionBy(slice_keys).orderBy(_ORDER_COLUMNS)
    slice_summary_df = (
        partitioned_df.groupBy(slice_keys)
        .agg(count_if(is_upsert).alias("upserts"), F.min(change).alias("first"))
        .select(
            *slice_keys,
            (F.sum("upserts").over(key_window) - col("upserts")).alias(
                "upserts_before"
            ),
            lead("first").over(key_window).alias("following"),
        )
    )
    return partitioned_df.join(slice_summary_df.hint("merge"), slice_keys).withColumns(
        {
            "version": when(
                is_upsert,
                col("upserts_before") + count_if(is_upsert).over(slice_window),
            ),
            "next": coalesce(lead(change).over(slice_window), "following"),
        }
    )
