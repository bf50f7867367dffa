"""Tests for matching cancellations to bookings when they arrive in either order."""

from collections import Counter
from dataclasses import replace

from staylake.operators.changes import CODE_BUCKET
from staylake.streaming import finish
from staylake.streaming.cancellations import start_cancellation_matching
from tests.extracts import booking, change
from tests.helpers import collect_multiset, bookings, changes, to_local_path, outage

MATCH_COLUMNS = ["travel_code", "status", "cancellations", "matched_rows", "total"]


def test_matches_in_either_arrival_order_across_restarts_and_replays(
    source, subscription, named
):
    bookings_table = named("bookings")
    matches_table = named("matches", CODE_BUCKET)
    bookings_table.append(bookings(booking(1), booking(1), booking(3)))
    source.append(changes(change(10, "delete", 2), change(11, "upsert", 3)))
    finish(start_cancellation_matching(subscription, bookings_table, matches_table))
    assert collect_multiset(matches_table.read(), *MATCH_COLUMNS) == Counter(
        [(2, "waiting", 1, 0, None)]
    )

    bookings_table.append(bookings(booking(2, total=5)))
    source.append(
        changes(
            change(10, "delete", 2), change(12, "delete", 1), change(13, "delete", 1)
        )
    )
    with outage(matches_table, "rewrite_partitions"):
        finish(start_cancellation_matching(subscription, bookings_table, matches_table))
    finish(start_cancellation_matching(subscription, bookings_table, matches_table))
    assert collect_multiset(matches_table.read(), *MATCH_COLUMNS) == Counter(
        [(1, "matched", 2, 2, 200), (2, "matched", 1, 1, 5)]
    )


def test_batch_updates_state_once_per_travel_code(source, subscription, named):
    bookings_table = named("bookings", None)
    matches_table = named("matches", CODE_BUCKET)
    bookings_table.append(
        bookings(
            booking(1), booking(1), booking(2, total=None), booking(3), booking(None)
        )
    )
    cancellations = [
        change(10, "delete", 1),
        change(11, "delete", 2),
        change(12, "delete", 4),
    ]
    source.append(
        changes(*cancellations * 2, change(13, "delete", None), change(14, None, 3))
    )
    finish(
        query := start_cancellation_matching(
            subscription, bookings_table, matches_table
        )
    )
    assert collect_multiset(matches_table.read(), *MATCH_COLUMNS) == Counter(
        [
            (1, "matched", 1, 2, 200),
            (2, "matched", 1, 1, None),
            (4, "waiting", 1, 0, None),
        ]
    )
    rows_updated = {
        state.operatorName: state.numRowsUpdated
        for state in query.recentProgress[0].stateOperators
    }
    assert rows_updated == {"dedupe": 3, "stateStoreSave": 4}


def test_scheduled_run_writes_no_changelog_and_can_alternate_with_interval_trigger(
    source, subscription, named
):
    bookings_table = named("bookings", None)
    matches_table = named("matches", CODE_BUCKET)
    state_dir = to_local_path(subscription.checkpoint) / "state"
    bookings_table.append(bookings(booking(1)))
    source.append(changes())
    finish(start_cancellation_matching(subscription, bookings_table, matches_table))
    assert matches_table.read().isEmpty() and not any(state_dir.rglob("*.changelog"))

    source.append(changes(change(10, "delete", 1), change(11, "delete", 2)))
    query = start_cancellation_matching(
        replace(subscription, every_ms=200), bookings_table, matches_table
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert any(state_dir.rglob("*.changelog"))

    bookings_table.append(bookings(booking(2, total=5)))
    finish(start_cancellation_matching(subscription, bookings_table, matches_table))
    assert collect_multiset(matches_table.read(), *MATCH_COLUMNS) == Counter(
        [(1, "matched", 1, 1, 100), (2, "matched", 1, 1, 5)]
    )
