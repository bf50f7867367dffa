"""Tests that each data quality check detects its target issue without false positives. Misspellings are synthetic."""

from collections import Counter

from staylake.operators.comparison import (
    compare_days,
    find_conflicting_codes,
    detect_load_drift,
)
from staylake.operators.places import find_unmatched_places
from staylake.tables.manifest import check_manifest, write_manifest
from tests.extracts import NAN, booking
from tests.helpers import collect_multiset, bookings, make_df

MONDAY = 20210104
TUESDAY = 20210105
WEDNESDAY = 20210106


def test_compare_days_detects_duplicate_rows_swapped_values_and_moved_nulls(spark):
    shared_rows = [booking(1, None, total=NAN), booking(None, None)]
    source_rows = [
        booking(1, MONDAY),
        booking(1, TUESDAY, total=1),
        booking(2, TUESDAY, total=2),
    ]
    copy_rows = [
        *[booking(1, MONDAY)] * 3,
        booking(1, TUESDAY, total=2),
        booking(2, TUESDAY, total=1),
    ]
    source_rows.append(booking(None, WEDNESDAY, user_code=5))
    copy_rows.append(booking(5, WEDNESDAY, user_code=None))
    comparison_df = compare_days(
        bookings(*shared_rows, *source_rows),
        bookings(*copy_rows, *reversed(shared_rows)),
    )
    assert collect_multiset(
        comparison_df, "day_key", "source_rows", "copy_rows", "identical"
    ) == Counter(
        [
            (None, 2, 2, True),
            (MONDAY, 1, 3, False),
            (TUESDAY, 2, 2, False),
            (WEDNESDAY, 1, 1, False),
        ]
    )
    differing_columns = dict(
        list(collect_multiset(comparison_df, "day_key", "differing_columns"))
    )
    assert (differing_columns[TUESDAY], differing_columns[WEDNESDAY]) == (
        "",
        "travel_code,user_code",
    )


def test_conflict_check_ignores_resent_rows_but_flags_nulled_values(spark):
    resent_rows = [
        booking(1, total=NAN),
        booking(1, total=NAN, load_no=1),
        booking(None),
        booking(None, None),
    ]
    df = bookings(*resent_rows, booking(2), booking(2), booking(2, place=None, total=5))
    assert collect_multiset(find_conflicting_codes(df)) == Counter(
        [(2, 3, "place,total")]
    )


def test_only_significant_increase_is_flagged_as_drift(spark):
    refund_and_row_counts = [(4, 200), (6, 200), (2, 3), (60, 200)]
    rows = [
        booking(load_no=load_no, total=-1 if i < refund_count else 1)
        for load_no, (refund_count, row_count) in enumerate(refund_and_row_counts)
        for i in range(row_count)
    ]
    drifted_df = detect_load_drift(bookings(*rows)).filter("drifted")
    assert collect_multiset(
        drifted_df, "load_no", "flaw", "share", "earlier_share"
    ) == Counter([(3, "total_not_positive", 0.3, 12 / 403)])


def test_misspelled_place_is_resolved_only_when_unambiguous(spark):
    known_places = [
        "Sao Paulo (SP)",
        "Bom Jesus (PI)",
        "Bom Jesus (RS)",
        "Ribeirão (PE)",
    ]
    expected_matches = {
        "SÃO PAULO": "Sao Paulo (SP)",
        "ribeirao (pe) ": "Ribeirão (PE)",
        "Bom Jesus": None,
        "": None,
    }
    df = bookings(
        *(booking(place=place) for place in [*known_places, *expected_matches, None])
    )
    unmatched_df = find_unmatched_places(
        df, make_df("places", *({"place": place} for place in known_places))
    )
    assert (
        dict(list(collect_multiset(unmatched_df, "place", "likely_place")))
        == expected_matches
    )
    assert collect_multiset(unmatched_df.filter("served"), "place", "total") == Counter(
        [("SÃO PAULO", 100)]
    )


def test_manifest_is_stale_after_appends_and_rewrites(table):
    def get_stale_partitions():
        stale_df = check_manifest(table).filter("NOT up_to_date")
        return set(
            collect_multiset(
                stale_df, "day_key", "files", "unlisted_files", "vanished_files"
            )
        )

    table.append(bookings(booking(1, MONDAY), booking(2, TUESDAY), booking(3, None)))
    assert len(get_stale_partitions()) == 3
    write_manifest(table)
    assert not get_stale_partitions()
    table.append(bookings(booking(4, None)))
    table.replace_partitions(bookings(booking(5, MONDAY)))
    assert get_stale_partitions() == {(None, 2, 1, 0), (MONDAY, 1, 1, 1)}
