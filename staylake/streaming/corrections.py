"""Apply streams of corrections and cancellations to the booking table or only to its revenue aggregates.

Changes are delivered at least once and in any order, so both streams keep the latest change per travel
code in a change log partitioned by ``code_bucket``. Each batch reads and rewrites only the affected
buckets. Changes are applied before they are logged, so a replay completes a partially failed batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from staylake.jobs.upkeep import merge_changes
from staylake.operators.changes import (
    CODE_BUCKET,
    CODE_BUCKETS,
    SUPERSEDED,
    get_latest_changes,
    find_conflicting_changes,
    get_upserted_bookings,
    with_code_bucket,
)
from staylake.operators.joins import semi_join_codes, lookup_join
from staylake.scratch import ScratchDir
from staylake.streaming.running_revenue import (
    RunningRevenue,
    compute_contributions,
    negate_contributions,
)
from staylake.streaming.subscription import Subscription
from staylake.tables import CatalogTable, FolderTable, Table
from staylake.tables.manifest import list_data_files
from staylake.tables.partitions import (
    PartitionValue,
    build_partition_filter,
    collect_key_set,
    parse_key_set,
)

_MERGE_KEY = ["travel_code"]

# Buckets larger than this multiple of the average bucket size are checked for hot keys.
_BUCKET_SKEW_FACTOR = 2

# Called with the new latest changes, the logged changes they supersede, the codes with no previous
# change, the affected buckets and the load ID.
ChangeHandler = Callable[
    [DataFrame, DataFrame, DataFrame, set[PartitionValue], str], None
]


def start_change_merge(
    changes: Subscription,
    change_log: Table,
    bookings: CatalogTable,
    num_buckets: int = CODE_BUCKETS,
) -> StreamingQuery:
    """Merge each batch of corrections and cancellations into ``bookings``, rewriting only the affected days.

    A change is merged only if it is newer than the logged one, so a stale, late-arriving correction
    cannot overwrite a newer one or restore a cancelled booking. ``num_buckets`` is fixed for the
    lifetime of the change log; allow one bucket per few million changed bookings.
    """
    num_buckets = changes.remember("code_buckets", lambda: num_buckets)
    return _start_change_stream(
        changes,
        change_log,
        num_buckets,
        lambda latest_df, *_: merge_changes(bookings, latest_df),
    )


def start_net_revenue(
    changes: Subscription,
    bookings_df: DataFrame,
    change_log: Table,
    target: CatalogTable,
    num_buckets: int = CODE_BUCKETS,
) -> StreamingQuery:
    """Incrementally maintain the net revenue of ``bookings_df`` as corrections and cancellations arrive.

    ``bookings_df`` is read once, on the first start, and each code's contribution is stored with the
    checkpoint. Each batch retracts the previous contributions of its codes and adds their new ones.
    Set ``num_buckets`` to allow one bucket per few million bookings.
    """
    num_buckets = changes.remember("code_buckets", lambda: num_buckets)
    baseline_table = FolderTable(
        changes.spark, changes.branch("booked").checkpoint, CODE_BUCKET
    )
    revenue = RunningRevenue(target)

    def combine_contributions(
        unchanged_df: DataFrame, logged_df: DataFrame
    ) -> DataFrame:
        return unchanged_df.drop(*_MERGE_KEY, CODE_BUCKET).unionByName(
            compute_contributions(get_upserted_bookings(logged_df))
        )

    def initialize_revenue() -> None:
        baseline_table.overwrite(
            with_code_bucket(
                compute_contributions(bookings_df, *_MERGE_KEY), num_buckets
            )
        )
        contributions_df = baseline_table.read()
        if change_log.exists():
            logged_df = change_log.read()
            contributions_df = combine_contributions(
                lookup_join(
                    contributions_df,
                    logged_df.select(_MERGE_KEY),
                    _MERGE_KEY,
                    "left_anti",
                ),
                logged_df,
            )
        revenue.reset(contributions_df)

    def update_revenue(
        latest_df: DataFrame,
        superseded_df: DataFrame,
        new_codes_df: DataFrame,
        affected_buckets: set[PartitionValue],
        load_id: str,
    ) -> None:
        skewed_df = baseline_table.read_partitions(affected_buckets & skewed_buckets)
        previous_df = combine_contributions(
            semi_join_codes(
                baseline_table.read_partitions(affected_buckets),
                new_codes_df,
                skewed_df,
            ),
            superseded_df,
        )
        revenue.add(
            compute_contributions(get_upserted_bookings(latest_df)).unionByName(
                negate_contributions(previous_df)
            ),
            load_id,
        )

    changes.once("starting_revenue", initialize_revenue)
    skewed_buckets = set(
        changes.remember(
            "crowded_buckets", lambda: _find_skewed_buckets(baseline_table, num_buckets)
        )
    )
    return _start_change_stream(changes, change_log, num_buckets, update_revenue)


def _find_skewed_buckets(
    baseline_table: Table, num_buckets: int
) -> list[PartitionValue]:
    """Return the buckets that may contain a hot key. The table has no duplicates, so file sizes reveal skew."""
    bucket_sizes = dict(
        list_data_files(baseline_table, range(num_buckets))
        .groupBy(CODE_BUCKET)
        .sum("bytes")
        .collect()
    )
    avg_size = sum(bucket_sizes.values()) / num_buckets
    return [
        bucket
        for bucket, size in bucket_sizes.items()
        if size > _BUCKET_SKEW_FACTOR * avg_size
    ]


def _start_change_stream(
    changes: Subscription,
    change_log: Table,
    num_buckets: int,
    apply_changes: ChangeHandler,
) -> StreamingQuery:
    if change_log.partition_column != CODE_BUCKET:
        raise ValueError(f"{change_log.address} has to be partitioned by {CODE_BUCKET}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(changes.spark) as scratch:

            def materialize_with_buckets(
                df: DataFrame,
            ) -> tuple[DataFrame, set[PartitionValue]]:
                materialized_df, metrics = scratch.keep_measured(
                    with_code_bucket(df, num_buckets),
                    buckets=collect_key_set(CODE_BUCKET),
                )
                return materialized_df, parse_key_set(metrics["buckets"])

            latest_df, affected_buckets = materialize_with_buckets(
                get_latest_changes(batch_df)
            )
            superseded_df = retained_df = latest_df.limit(0)
            new_codes_df = latest_df.select(_MERGE_KEY)
            if change_log.exists():
                logged_df = change_log.read_partitions(affected_buckets)
                conflicts_df = scratch.keep(
                    find_conflicting_changes(logged_df, latest_df)
                )
                flagged_df = latest_df.join(
                    conflicts_df.select(*_MERGE_KEY, SUPERSEDED), _MERGE_KEY, "left"
                )
                accepted_df, affected_buckets = materialize_with_buckets(
                    flagged_df.filter(isnull(SUPERSEDED) | col(SUPERSEDED))
                )
                latest_df, new_codes_df = accepted_df.drop(
                    SUPERSEDED
                ), accepted_df.filter(isnull(SUPERSEDED)).select(_MERGE_KEY)
                superseded_df = conflicts_df.filter(SUPERSEDED)
                retained_df = logged_df.filter(
                    build_partition_filter(CODE_BUCKET, affected_buckets)
                ).join(superseded_df, _MERGE_KEY, "left_anti")
            if affected_buckets:
                apply_changes(
                    latest_df,
                    superseded_df,
                    new_codes_df,
                    affected_buckets,
                    changes.load_id(batch_id),
                )
                change_log.replace_partitions(latest_df.unionByName(retained_df), "LOG")

    if change_log.exists():
        change_log.refresh()
    return changes.for_each_batch(changes.rows(), process_batch)
