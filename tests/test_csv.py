"""Tests for reading and writing CSV files on disk. All file contents are synthetic."""

from collections import Counter

import pytest

from staylake.operators.deliveries import check_delivery_structure, fingerprint_files
from staylake.scratch import ScratchDir
from staylake.session import settings
from staylake.sources.csv_lines import read_lines
from tests.extracts import HEADER_LINE
from tests.helpers import collect_multiset, make_df, make_lines_df

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    for name, line_count in (("a.csv", 900), ("b.csv", 3)):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, line_count + 1))
        )
    with settings(spark, SMALL_PARTITIONS_CONF):
        numbered_lines = read_lines(spark, str(tmp_path)).collect()
    assert len(numbered_lines) == 903
    assert all(line.line_no == int(line.line_text) for line in numbered_lines)


def test_structure_check_reports_malformed_headers(spark):
    headerless_df = make_df(
        "booking_lines", {"file_id": 4, "line_no": 2, "line_text": "a,b"}
    )
    files = {
        1: ["  ", "a"],
        2: [HEADER_LINE + ",name", HEADER_LINE],
        3: [HEADER_LINE.upper(), ",,,,,,,"],
    }
    structure_df = check_delivery_structure(make_lines_df(files).union(headerless_df))
    assert collect_multiset(
        structure_df,
        "file_id",
        "header_fields",
        "header_ok",
        "short_lines",
        "long_lines",
    ) == Counter(
        [
            (1, 0, False, 0, 1),
            (2, 9, False, 1, 0),
            (3, 8, False, 0, 0),
            (4, 0, False, 0, 1),
        ]
    )


def test_fingerprints_depend_on_line_order_but_not_line_numbers(spark):
    numbered_lines = zip((1, 7, 300_000), "hab")
    non_contiguous_df = make_df(
        "booking_lines",
        *({"file_id": 2, "line_no": n, "line_text": t} for n, t in numbered_lines),
    )
    contiguous_df = make_lines_df(
        {1: ["h", "a", "b"], 3: ["h", "b", "a"], 4: ["h", "a", "b", "", ""]}
    )
    with ScratchDir(spark) as scratch:
        fingerprints = dict(
            list(
                collect_multiset(
                    fingerprint_files(contiguous_df.union(non_contiguous_df), scratch),
                    "file_id",
                    "fingerprint",
                )
            )
        )
    assert fingerprints[1] == fingerprints[2]
    assert len(set(fingerprints.values())) == 3
