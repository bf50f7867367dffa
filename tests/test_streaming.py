"""Test streaming queries across restarts, failures and batch replays."""

import os
import random
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from staylake.operators.changes import CODE_BUCKET
from staylake.streaming import Subscription, finish, watching
from staylake.streaming.carried import DoubleBufferedState
from staylake.streaming.ingest import LandingFolder, start_csv_ingest
from staylake.streaming.corrections import start_change_merge, start_net_revenue
from tests.extracts import booking, change
from tests.helpers import (
    collect_multiset,
    bookings,
    changes,
    collect_travel_codes,
    to_local_path,
    outage,
    list_stored_files,
)

JANUARY, FEBRUARY = 20210105, 20210205


def test_landing_files_are_ingested_exactly_once(spark, table, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    subscription = Subscription(
        LandingFolder(spark, str(landing_dir)), str(tmp_path / "checkpoint")
    )
    (landing_dir / "first [1] 100%.csv").write_text(
        "travelCode,date\n1,01/05/2021\n1,01/05/2021\n"
    )
    with outage(table, "append_once"):
        finish(start_csv_ingest(subscription, table))
    (landing_dir / "from last year.csv").write_text("date,travelCode\nnone,2\n")
    os.utime(landing_dir / "from last year.csv", (10**9, 10**9))
    for _ in range(2):
        finish(start_csv_ingest(subscription, table))
    assert collect_travel_codes(table.read()) == [1, 1, 2]


def test_replayed_batch_keeps_load_number_and_arrival_time(spark, table, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    subscription = Subscription(
        LandingFolder(spark, str(landing_dir)), str(tmp_path / "checkpoint")
    )
    (landing_dir / "first.csv").write_text("travelCode\n1\n")
    with outage(table, "append_once"):
        finish(start_csv_ingest(subscription, table, first_load_no=10))
    (landing_dir / "second.csv").write_text("travelCode\n2\n")
    finish(start_csv_ingest(subscription, table, first_load_no=99))
    first, second = table.read().orderBy("travel_code").collect()
    assert (first.load_no, second.load_no) == (
        10,
        11,
    ) and first.received_at < second.received_at


def test_out_of_order_upsert_does_not_restore_deleted_booking(
    source, subscription, named
):
    change_log = named("log", CODE_BUCKET)
    table = named("bookings")
    table.append(bookings(booking(1), booking(2), booking(3, FEBRUARY)))
    february_files = list_stored_files(table, FEBRUARY)
    source.append(
        changes(
            change(1, "delete", 1, sent=20), change(2, "upsert", 2, sent=20, total=5)
        )
    )
    with outage(table, "rewrite_partitions"):
        finish(start_change_merge(subscription, change_log, table))
    source.append(
        changes(*(change(2 + code, "upsert", code, sent=10) for code in (1, 2, 4)))
    )
    finish(start_change_merge(subscription, change_log, table))
    assert collect_multiset(table.read(), "travel_code", "total") == Counter(
        [(2, 5), (3, 100), (4, 100)]
    )
    assert list_stored_files(table, FEBRUARY) == february_files


def test_milestone_notifications_are_emitted_exactly_once(source, subscription, named):
    outbox = named("outbox", None)

    def append_and_process(**totals):
        source.append(
            bookings(
                *(
                    booking(load_no=int(key[1:]), total=total)
                    for key, total in totals.items()
                )
            )
        )
        finish(
            watching.start_milestone_notifications(
                subscription, outbox, milestones=[100, 200, 900]
            )
        )

    with outage(DoubleBufferedState, "save"):
        append_and_process(n0=0.99, n1=1.01, n2=-2)
    append_and_process(n3=5)
    append_and_process(n4=4)
    assert collect_multiset(
        outbox.read(), "milestone_cents", "load_no", "running_cents"
    ) == Counter([(100, 1, 200), (200, 1, 200), (900, 4, 900)])
    with pytest.raises(ValueError):
        watching.start_milestone_notifications(
            replace(subscription, files_per_batch=1), outbox
        )


def test_heavy_hitters_are_found_with_bounded_state(
    spark, source, subscription, folder
):
    rng = random.Random(3)
    report = folder("report", None)
    min_share = 0.1
    max_error = 0.04
    loads = [
        ["steady"] * 50
        + [f"burst {load_no}"] * 60
        + [f"rare {rng.randrange(60)}" for _ in range(340)]
        for load_no in range(3)
    ]
    for names in loads:
        source.append(bookings(*(booking(hotel_name=name) for name in [*names, None])))
        with outage(report, "overwrite"):
            finish(
                watching.start_hotel_heavy_hitters(
                    subscription, report, min_share, max_error
                )
            )
        finish(
            watching.start_hotel_heavy_hitters(
                subscription, report, min_share, max_error
            )
        )

    [heavy_hitter] = report.read().collect()
    assert (heavy_hitter.hotel_name, heavy_hitter.all_rows) == ("steady", 1350)
    assert 150 - max_error * 1350 <= heavy_hitter.est_rows < 150
    for state_dir in to_local_path(subscription.checkpoint).glob("carried/*"):
        assert spark.read.parquet(str(state_dir)).count() <= 1 / max_error + 1
