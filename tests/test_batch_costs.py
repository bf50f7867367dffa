"""Tests that a micro-batch's cost depends on its own rows, not on the number of earlier batches."""

import logging
import random
from dataclasses import replace
from unittest import mock
from staylake.operators.revenue import compute_serving_revenue
from staylake.plans import streams
from staylake.serving.snapshot_table import SnapshotTable
from staylake.streaming.corrections import start_net_revenue
from tests.extracts import booking
from tests.helpers import bookings, to_local_path

JANUARY, FEBRUARY = 20210105, 20210205


def list_metadata_files(table):
    return sorted(
        path
        for path in to_local_path(table.location).glob("_*/**/[0-9]*")
        if path.is_file()
    )


def test_repeated_publishes_leave_one_marker_and_one_history_file(spark, namespace):
    snapshots = SnapshotTable(spark, f"{namespace}.snapshots")
    revenue_df = compute_serving_revenue(bookings(booking()))
    snapshots.publish(revenue_df.limit(0), 0)
    assert not snapshots.table.exists()
    for update_ms in range(200, 1400, 200):
        snapshots.publish(revenue_df, update_ms)
    assert len(list_metadata_files(snapshots.table)) == 2
    assert snapshots.publish(revenue_df, 400) == 0 and snapshots.read().count() == 6


def test_long_history_uses_few_files_and_overwrite_does_not_copy_them(folder):
    table = folder("report", None)
    df = bookings(booking())
    with mock.patch("staylake.tables.history._ENTRIES_PER_FILE", 20):
        for _ in range(50):
            table.history.record("WRITE", "append", 0, 0, df.schema)
        mtimes_before = {
            path: path.stat().st_mtime_ns for path in list_metadata_files(table)[:-1]
        }
        table.overwrite(df)
    assert (
        len(mtimes_before) == 2
        and {path: path.stat().st_mtime_ns for path in list_metadata_files(table)[:-1]}
        == mtimes_before
    )
    assert [entry.version for entry in table.history.read().collect()] == list(
        reversed(range(51))
    )
