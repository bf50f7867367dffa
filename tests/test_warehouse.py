"""Tests for SCD Type 2 version history, the star schema, clustering and file format conversion."""

from collections import Counter
from unittest import mock

import pytest
from pyspark.sql.functions import col, rand, when

from staylake.jobs.conversion import FormatConversionError, convert_format
from staylake.jobs.star_schema import StarSchema
from staylake.jobs.versions import VersionHistory
from staylake.operators.changes import CODE_BUCKET
from staylake.session import settings
from staylake.streaming import Subscription
from staylake.streaming.subscription import SourceRewritten
from staylake.tables import CatalogTable
from staylake.tables.clustering import file_ranges, write_clustered
from tests.extracts import booking, change
from tests.helpers import (
    collect_multiset,
    bookings,
    changes,
    make_df,
    to_local_path,
    outage,
    list_stored_files,
)

VALIDITY_COLUMNS = ["version", "valid_from_ms", "valid_to_ms", "ended_by"]
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_late_arriving_upsert_is_closed_by_previous_no_op_delete(named):
    history = VersionHistory(named("versions", CODE_BUCKET))
    history.start(bookings(booking(1), booking(1), booking(None)))
    assert (
        history.apply(
            changes(change(1, "delete", 1, sent=10), change(3, "delete", 1, sent=30))
        )
        == 2
    )
    late_changes_df = changes(*[change(2, "upsert", 1, sent=20)] * 2)
    assert history.apply(late_changes_df) == 1
    expected_versions = [
        *[(0, None, 10_000, "delete")] * 2,
        (1, 20_000, 30_000, "delete"),
        (0, None, None, None),
    ]
    assert collect_multiset(history.read(), *VALIDITY_COLUMNS) == Counter(
        expected_versions
    )

    files_before = list_stored_files(history.table)
    assert history.apply(late_changes_df) == 0
    assert list_stored_files(history.table) == files_before


def test_versions_of_one_travel_code_are_sequential_across_tasks(spark, folder):
    history = VersionHistory(folder("versions", CODE_BUCKET))
    history.start(bookings(booking(1)))
    with settings(spark, LARGE_INPUT_CONF):
        history.apply(
            changes(*(change(-sent, "upsert", 1, sent) for sent in range(1, 201)))
        )
    intermediate_versions = [
        (version, 1000 * version, 1000 * (version + 1), "upsert")
        for version in range(1, 200)
    ]
    assert collect_multiset(history.read(), *VALIDITY_COLUMNS) == Counter(
        [(0, None, 1000, "upsert"), *intermediate_versions, (200, 200_000, None, None)]
    )


def test_star_schema_extend_is_idempotent_and_preserves_surrogate_keys_and_files(
    spark, tmp_path
):
    star = StarSchema(spark, str(tmp_path))
    places_df = make_df("places", {"place": "Natal (RN)", "area_name": "North"})
    star.extend(
        bookings(booking(1), booking(2, hotel_name=None, user_code=None)), places_df
    )
    initial_hotels = collect_multiset(star.hotels.table.read())
    initial_fact_files = list_stored_files(star.facts)

    batch_df = bookings(
        *[booking(3, hotel_name="Annex", load_no=1)] * 2,
        booking(4, hotel_name=None, load_no=1),
    )
    with outage(star.facts, "append", after=False):
        star.extend(batch_df, places_df)
    with settings(spark, LARGE_INPUT_CONF):
        assert star.extend(batch_df, places_df) == 3
    [new_hotel] = collect_multiset(star.hotels.table.read()) - initial_hotels
    assert new_hotel[1:] == ("Annex", "Natal (RN)", "North")
    assert all(0 < key < new_hotel[0] for key, *_ in initial_hotels)
    assert initial_fact_files < list_stored_files(star.facts)

    paths_before = set(tmp_path.rglob("*"))
    assert star.extend(batch_df, places_df) == 0
    assert set(tmp_path.rglob("*")) == paths_before
    assert collect_multiset(star.read(), "travel_code", "user_code") == Counter(
        [(1, 7), (2, None), (3, 7), (3, 7), (4, 7)]
    )


@pytest.mark.parametrize("hot_share", [0, 0.24])
def test_clustering_enables_data_skipping_on_either_column(
    spark, folder, medium_extract, hot_share
):
    source = folder("source", None)
    clustered = folder("copy", None)
    columns = ["user_code", "hotel_name"]
    df = spark.read.parquet(f"{medium_extract}/bookings.parquet").select(columns)
    for seed, (name, hot_value) in enumerate(df.dropna().first().asDict().items()):
        df = df.withColumn(
            name, when(rand(100 * seed) < hot_share, hot_value).otherwise(col(name))
        )
    total_rows = source.append(df).rows
    write_clustered(source, clustered, *columns)

    pair_counts = collect_multiset(source.read())
    file_stats = file_ranges(clustered, *columns).collect()
    assert collect_multiset(clustered.read(), *columns) == pair_counts
    assert (
        len({file.file_no for file in file_stats})
        == len({file.path for file in file_stats})
        == len(file_stats)
        <= 64
    )
    assert max(file.row_count for file in file_stats) <= 0.04 * total_rows + max(
        pair_counts.values()
    )
    for index, name in enumerate(columns):
        distinct_values = {pair[index] for pair in pair_counts} - {None}
        column_stats = [
            (file[f"min_{name}"], file[f"max_{name}"], file.row_count)
            for file in file_stats
        ]
        rows_scanned = sum(
            row_count
            for value in distinct_values
            for low, high, row_count in column_stats
            if low is not None and low <= value <= high
        )
        assert rows_scanned <= 0.3 * total_rows * len(distinct_values)


def test_convert_format_preserves_rows_and_history_and_invalidates_subscriptions(
    named, tmp_path
):
    table = named("bookings")
    table.append(bookings(booking(1), booking(1), booking(2, day=None)))
    expected_rows = collect_multiset(table.read())
    subscription = Subscription(table, str(tmp_path / "checkpoint"))
    subscription.check_source()

    backup_table = convert_format(table, "orc")
    assert (table.file_format, backup_table.file_format) == ("orc", "parquet")
    assert (
        collect_multiset(table.read())
        == collect_multiset(backup_table.read())
        == expected_rows
    )
    assert not list_stored_files(table) and list(
        to_local_path(table.location).glob("day_key=*/*.orc")
    )
    assert [entry.write_mode for entry in table.history.read().collect()] == [
        "overwrite",
        "append",
    ]
    assert convert_format(table, "ORC") is None
    with pytest.raises(SourceRewritten):
        subscription.check_source()


def test_convert_format_keeps_original_table_when_validation_fails(
    spark, named, namespace
):
    table = named("bookings")
    original_overwrite = CatalogTable.overwrite
    table.append(bookings(booking(1), booking(1)))
    lossy_overwrite_patch = mock.patch.object(
        CatalogTable,
        "overwrite",
        lambda target, df, **_: original_overwrite(target, df.distinct()),
    )
    with lossy_overwrite_patch, pytest.raises(FormatConversionError):
        convert_format(table, "orc")
    assert (table.file_format, table.read().count()) == ("parquet", 2)
    assert [
        entry.name
        for entry in spark.catalog.listTables(namespace)
        if not entry.isTemporary
    ] == ["bookings"]
