"""Test table and stream recovery from failed writes, overwrites, stale manifests and invalid records."""

import os
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from staylake import files
from staylake.jobs.upkeep import archive_days, merge_changes
from staylake.schemas import BOOKING_COLUMNS
from staylake.streaming import finish, watching
from staylake.tables.catalog import AUTO_MANIFEST_PROPERTY
from staylake.tables.manifest import (
    check_manifest,
    read_through_manifest,
    write_manifest,
)
from tests.extracts import booking
from tests.helpers import collect_multiset, bookings, collect_travel_codes

MONDAY, TUESDAY = 20210104, 20210105


def make_bookings_df(*rows):
    return bookings(*rows).select(BOOKING_COLUMNS)


def write_unregistered_files(table, df):
    """Simulate a load that writes its data files but fails before updating the catalog."""
    df.write.mode("append").partitionBy("day_key").parquet(table.location)


def test_auto_manifest_property_survives_overwrite_with_new_schema(spark, named):
    table = named("bookings")
    table.append(make_bookings_df(booking(1, MONDAY)))
    table.set_auto_manifest(True)
    table.overwrite(make_bookings_df(booking(2, TUESDAY)).withColumn("note", lit("x")))
    assert collect_multiset(check_manifest(table), "day_key", "up_to_date") == {
        (TUESDAY, True): 1
    }
    assert (AUTO_MANIFEST_PROPERTY, "true") in collect_multiset(
        spark.sql(f"SHOW TBLPROPERTIES {table.sql_name}")
    )


def test_read_through_manifest_ignores_unlisted_files(table):
    table.append(make_bookings_df(booking(1), booking(2, None)))
    write_manifest(table)
    table.append(make_bookings_df(booking(3)))
    assert collect_travel_codes(read_through_manifest(table)) == [1, 2]


def test_milestone_stream_quarantines_totals_that_overflow_cents(
    source, subscription, named
):
    outbox = named("outbox", None)
    rejects = named("rejects", None)
    source.append(bookings(booking(total=1e18), booking(total=2)))
    finish(watching.start_milestone_notifications(subscription, outbox, [100], rejects))
    assert (collect_multiset(outbox.read(), "running_cents"), rejects.size()) == (
        {(200,): 1},
        1,
    )


def test_history_is_restored_after_interrupted_overwrite(spark, folder):
    table = folder("bookings")
    table.append(make_bookings_df(booking(1)))
    files.move(spark, table.history.folder, table.history._parked)
    folder("bookings").overwrite(make_bookings_df(booking(2)))
    assert collect_multiset(table.history.read(), "version", "write_mode") == Counter(
        [(0, "append"), (1, "overwrite")]
    )
