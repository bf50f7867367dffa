"""Tests for table writes, write history, manifests and catalog registration."""

import shutil
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from staylake.jobs.reading import copy_after_day, show_after_day
from staylake.schemas import BOOKING_COLUMNS, BOOKING_SCHEMA
from staylake.session import settings
from staylake.tables import FolderTable, ensure_database
from staylake.tables.manifest import (
    get_manifest_folder,
    read_through_manifest,
    write_manifest,
)
from staylake.tables.partitions import NULL_PARTITION, rebalance_by_partition
from tests.extracts import booking
from tests.helpers import (
    collect_multiset,
    bookings,
    collect_travel_codes,
    to_local_path,
    outage,
    get_physical_plan,
    list_stored_files,
)

MONDAY, TUESDAY = 20210104, 20210105


def make_three_partition_bookings():
    return bookings(booking(1, MONDAY), booking(2, TUESDAY), booking(3, None)).select(
        BOOKING_COLUMNS
    )


def make_tuesday_bookings(*travel_codes):
    return bookings(*(booking(code, TUESDAY) for code in travel_codes)).select(
        BOOKING_COLUMNS
    )


def get_write_history(table):
    history = table.history.read().select(
        "version", "write_mode", "num_rows", "table_rows"
    )
    return [tuple(row) for row in history.collect()]


def listed_files(table):
    manifest_paths = to_local_path(get_manifest_folder(table)).glob("day_key=*/*.txt")
    entries = [
        (path.parent, to_local_path(line))
        for path in manifest_paths
        for line in path.read_text().splitlines()
    ]
    assert all(
        partition_dir.name == file.parent.name for partition_dir, file in entries
    )
    return sorted(file for _, file in entries)


def test_append_does_not_deduplicate(table):
    table.append(make_three_partition_bookings())
    assert table.append(make_three_partition_bookings()).keys == {MONDAY, TUESDAY, None}
    assert collect_travel_codes(table.read()) == [1, 1, 2, 2, 3, 3]


def test_overwrite_removes_old_partitions_and_preserves_history(table):
    table.append(make_three_partition_bookings())
    table.append(make_tuesday_bookings(4))
    for _ in range(2):
        table.overwrite(make_tuesday_bookings(5, 6))
    table.append(make_tuesday_bookings(7))
    assert collect_travel_codes(table.read()) == [5, 6, 7]
    assert list_stored_files(table) == list_stored_files(table, TUESDAY)
    assert get_write_history(table) == [
        (4, "append", 1, 3),
        (3, "overwrite", 2, 2),
        (2, "overwrite", 2, 2),
        (1, "append", 1, 4),
        (0, "append", 3, 3),
    ]


def test_overwrite_allows_schema_change(table):
    table.append(make_three_partition_bookings())
    table.overwrite(make_tuesday_bookings(5).select("day_key", lit("x").alias("note")))
    assert collect_multiset(table.read(), "note", "day_key") == Counter(
        [("x", TUESDAY)]
    )
    assert len(table.read().columns) == len(get_write_history(table)) == 2


def test_replace_partitions_preserves_other_partitions(table):
    table.append(make_three_partition_bookings())
    other_partition_files = list_stored_files(table) - list_stored_files(table, TUESDAY)
    table.replace_partitions(make_tuesday_bookings(5, 6))
    assert collect_travel_codes(table.read()) == [1, 3, 5, 6]
    assert other_partition_files < list_stored_files(table)
    table.append(make_tuesday_bookings(7))
    assert get_write_history(table)[0] == (2, "append", 1, 5)


@pytest.mark.parametrize("write", ["append", "replace_partitions", "overwrite"])
def test_failed_write_leaves_data_and_history_unchanged(table, write):
    table.append(make_three_partition_bookings())
    failing_df = (
        make_tuesday_bookings(5)
        .repartition(1)
        .withColumn("price", raise_error("no").cast("float"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        getattr(table, write)(failing_df)
    assert get_write_history(table) == [(0, "append", 3, 3)]
    assert collect_travel_codes(table.read()) == [1, 2, 3]


@pytest.mark.parametrize("column", ["day_key", None])
@pytest.mark.parametrize("kind", ["named", "folder"])
def test_failed_overwrite_with_new_schema_preserves_table(request, kind, column):
    table = request.getfixturevalue(kind)("bookings", column)
    table.append(make_three_partition_bookings())
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.overwrite(
            make_tuesday_bookings(5)
            .repartition(1)
            .withColumn("note", raise_error("no").cast("string"))
        )
    assert (collect_travel_codes(table.read()), len(get_write_history(table))) == (
        [1, 2, 3],
        1,
    )


def test_new_session_continues_history_despite_clock_skew(spark, folder):
    first_writer = folder("bookings")
    first_writer.append(make_three_partition_bookings())
    second_writer = FolderTable(spark.newSession(), first_writer.location)
    with mock.patch("staylake.tables.history.time.time_ns", return_value=0):
        second_writer.append(make_tuesday_bookings(4))
    newer, older = second_writer.history.read().collect()
    assert (newer.version, newer.table_rows, newer.written_at) == (
        1,
        4,
        older.written_at,
    )


def test_alternating_writers_share_history(folder):
    writer_a = folder("bookings")
    writer_b = folder("bookings")
    for write in (
        writer_a.append,
        writer_b.append,
        writer_a.append,
        writer_b.overwrite,
        writer_a.append,
    ):
        write(make_tuesday_bookings(1))
    assert [
        (version, table_rows)
        for version, _, _, table_rows in get_write_history(writer_b)
    ] == [
        (4, 2),
        (3, 1),
        (2, 3),
        (1, 2),
        (0, 1),
    ]


def test_append_to_externally_written_folder_counts_existing_rows(folder):
    table = folder("foreign")
    make_three_partition_bookings().write.partitionBy("day_key").parquet(table.location)
    table.append(make_tuesday_bookings(4))
    assert collect_travel_codes(table.read()) == [1, 2, 3, 4]
    assert get_write_history(table) == [(0, "append", 1, 4)]


def test_schema_evolution_is_explicit_and_preserves_existing_files(table):
    table.append(make_three_partition_bookings())
    old_files = list_stored_files(table)
    evolved_df = make_tuesday_bookings(4).withColumn("channel", lit("web"))
    with pytest.raises(ValueError, match="channel"):
        table.append(evolved_df)
    table.widen(evolved_df.schema)
    table.append(evolved_df)
    table.append(make_tuesday_bookings(5))
    assert collect_multiset(table.read(), "channel") == Counter(
        {(None,): 4, ("web",): 1}
    )
    assert old_files < list_stored_files(table)


def test_replace_partitions_rejects_mismatched_partitioning(named):
    named("flat", None).append(make_three_partition_bookings())
    with pytest.raises(ValueError, match="not partitioned by day_key"):
        named("flat").replace_partitions(make_tuesday_bookings(4))


def test_append_once_completes_partial_commit_without_duplicates(table):
    table.append(make_three_partition_bookings())
    batch_df = make_three_partition_bookings().union(make_tuesday_bookings(2))
    files_before = list_stored_files(table)
    with outage(type(table), "_store"):
        table.append_once(batch_df, "a/load")
    for uncommitted_file in list_stored_files(table, MONDAY) - files_before:
        uncommitted_file.unlink()

    assert table.append_once(batch_df, "a/load").rows == 1
    assert table.append_once(batch_df, "a/load").rows == 0
    assert collect_travel_codes(table.read()) == [1, 1, 2, 2, 2, 3, 3]
    assert table.size() == 7


def test_append_does_not_commit_orphaned_task_output(table):
    table.append(make_tuesday_bookings(1))
    orphaned_dir = (
        to_local_path(table.location)
        / f"_temporary/0/task_1_0001_m_000000/day_key={MONDAY}"
    )
    orphaned_dir.mkdir(parents=True)
    shutil.copy(
        list_stored_files(table).pop(), orphaned_dir / "part-00000-left.parquet"
    )
    table.append(bookings(booking(2, MONDAY)).select(BOOKING_COLUMNS))
    assert collect_travel_codes(table.read()) == [1, 2]


def test_append_writes_one_file_per_small_partition_and_splits_skewed_partition(
    spark, table
):
    day_key = (
        when(col("id") % 10 < 7, MONDAY)
        .otherwise(TUESDAY + col("id") % 100)
        .cast("int")
    )
    skewed_df = spark.range(0, 200_000, 1, 16).select(
        xxhash64("id").alias("code"), day_key.alias("day_key")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        table.append(skewed_df)
    assert len(list_stored_files(table, MONDAY)) > 3
    assert len(list_stored_files(table) - list_stored_files(table, MONDAY)) == 30


def test_skewed_partition_of_identical_rows_is_split_without_random_salt(spark, table):
    duplicates_df = spark.range(0, 1_500_000, 1, 16).selectExpr(
        "1 AS code", f"{MONDAY} AS day_key"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}):
        table.append(duplicates_df)
    assert len(list_stored_files(table)) > 3 and "rand" not in get_physical_plan(
        rebalance_by_partition(duplicates_df, "day_key")
    )
    assert collect_multiset(table.read().groupBy("code", "day_key").count()) == {
        (1, MONDAY, 1_500_000): 1
    }


def test_show_after_day_prunes_partitions(table, capsys):
    table.append(make_three_partition_bookings())
    for pruned_file in list_stored_files(table, MONDAY) | list_stored_files(
        table, NULL_PARTITION
    ):
        pruned_file.write_text("made unreadable on purpose")
    assert collect_travel_codes(show_after_day(table, MONDAY, with_history=True)) == [2]
    stdout = capsys.readouterr().out
    assert "WRITE" in stdout and "Hotel Aurora" in stdout
    assert len(get_write_history(table)) == 1


def test_read_partitions_filters_rows_and_preserves_schema(table):
    table.append(bookings(booking(1, MONDAY), booking(2, TUESDAY), booking(3, None)))
    for partition_keys, expected in (
        ([None, TUESDAY, 19990101], [2, 3]),
        ([19990101], []),
        ([], []),
    ):
        df = table.read_partitions(partition_keys)
        assert (df.dtypes, collect_travel_codes(df)) == (table.read().dtypes, expected)


def test_folder_table_lists_only_requested_partitions(folder):
    table = folder("bookings")
    table.append(make_three_partition_bookings())
    assert len(table.read_partitions([MONDAY]).inputFiles()) == 1


def test_copy_after_day_overwrites_target_and_preserves_source(named):
    source, target = named("source"), named("target")
    for table in (source, target):
        table.append(make_three_partition_bookings())
    copy_after_day(source, target, MONDAY)
    assert (
        collect_travel_codes(source.read()),
        collect_travel_codes(target.read()),
    ) == ([1, 2, 3], [2])
    with pytest.raises(ValueError, match="same table"):
        copy_after_day(source, source, MONDAY)


def test_manifest_lists_each_current_file_once(folder):
    table = folder("with space [and] 100%")
    table.append(make_three_partition_bookings())
    table.append(make_tuesday_bookings(4))
    write_manifest(table)
    table.replace_partitions(make_tuesday_bookings(5))
    write_manifest(table)
    assert listed_files(table) == sorted(list_stored_files(table))
    assert collect_multiset(read_through_manifest(table)) == collect_multiset(
        table.read()
    )


def test_registering_and_dropping_external_table_preserves_data_files(folder, named):
    folder_table = folder("bookings")
    folder_table.append(make_three_partition_bookings())
    files_before = list_stored_files(folder_table)
    for _ in range(2):
        table = named("external")
        table.register_external(BOOKING_SCHEMA, folder_table.location)
        assert (table.schema(), collect_travel_codes(table.read())) == (
            BOOKING_SCHEMA,
            [1, 2, 3],
        )
    table.drop()
    assert list_stored_files(folder_table) == files_before


def test_register_external_rejects_managed_table_at_its_own_location(named):
    table = named("bookings")
    table.append(make_three_partition_bookings())
    with pytest.raises(ValueError, match="managed table"):
        table.register_external(BOOKING_SCHEMA, table.location)
    assert collect_travel_codes(table.read()) == [1, 2, 3]


def test_external_table_stays_external_after_overwrite(folder, named):
    folder_table = folder("bookings")
    folder_table.append(make_three_partition_bookings())
    table = named("external")
    table.register_external(BOOKING_SCHEMA, folder_table.location)
    table.overwrite(make_tuesday_bookings(4))
    assert (
        collect_travel_codes(table.read())
        == collect_travel_codes(folder_table.read())
        == [4]
    )
    assert not table.is_managed() and len(get_write_history(table)) == 2


def test_ensure_database_preserves_existing_location(spark, namespace, tmp_path):
    ensure_database(spark, namespace, str(tmp_path / "elsewhere"))
    assert spark.catalog.getDatabase(namespace).locationUri.endswith("warehouse.db")
