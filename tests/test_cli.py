"""Smoke tests for every CLI command, plus exit code checks."""

import re
import shlex
import subprocess
import sys
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest

import staylake
from staylake.cli.main import main
from staylake.schemas import BOOKING_SCHEMA
from tests.extracts import HEADER_LINE, booking, change
from tests.helpers import (
    collect_multiset,
    bookings,
    changes,
    collect_travel_codes,
    make_df,
    list_stored_files,
)


@pytest.fixture
def csv(tmp_path):
    records = [
        "1,7,Aurora,Natal (RN),1,10,10,01/04/2021",
        "2,8,Aurora,Ilha,1,5,5,01/05/2021",
        "3",
    ]
    (tmp_path / "delivery.csv").write_text("\n".join([HEADER_LINE, *records]))
    return tmp_path / "delivery.csv"


@pytest.fixture
def run(spark, namespace, tmp_path):
    """Return a CLI runner that expands ``db.`` to a fresh database and ``~`` to a temporary directory."""

    def run_commands(*command_lines):
        for line in command_lines:
            line = line.replace(" db.", f" {namespace}.").replace("~", str(tmp_path))
            assert main(shlex.split(line), spark) == 0, line

    return run_commands


def test_load_and_read_commands(run, csv, named, folder, capsys):
    run(
        f"load-append --csv {csv} --table db.bookings",
        f"load-overwrite --csv {csv} --table db.bookings --delivered-days-only",
        f"load-new-codes --csv {csv} --table db.bookings",
        "export --table db.bookings --folder ~/export",
        "load-publish --csv ~/export --folder ~/published --table db.published --same-header",
        "stream-csv --landing ~/export --target ~/published --checkpoint ~/checkpoint",
        "register --folder ~/published --table db.again",
        "refresh --table db.published",
        "write-manifest --table db.again --keep-current",
        "check-files --table db.again",
        "copy --source db.published --target db.copied --after-day 20210104",
        f"load-readable --csv {csv} --table db.readable --quarantine ~/quarantine",
        f"load-once --csv {csv} --table db.once --ledger db.ledger",
        f"check-deliveries --csv {csv}",
        f"check-values --csv {csv}",
        "show --table ~/published --after-day 20210104 --history",
        "show-stored --root ~ --name published",
        "sql --table db.again --query 'SELECT sum(travel_code) * 1111 FROM bookings'",
    )
    assert (
        collect_travel_codes(named("bookings").read())
        == collect_travel_codes(named("once").read())
        == [1, 2, 3]
    )
    assert (
        collect_travel_codes(named("copied").read()),
        collect_travel_codes(named("readable").read()),
    ) == ([2, 2], [1, 2])
    assert "13332" in capsys.readouterr().out


def test_load_stored_imports_orc_table_with_renamed_columns(run, named, tmp_path):
    legacy_df = bookings(booking(1)).withColumnsRenamed(
        {"travel_code": "code", "day_key": "day"}
    )
    legacy_df.withColumn("code", legacy_df.code.cast("int")).write.orc(
        str(tmp_path / "old")
    )
    rename_args = "--rename code=travel_code day=day_key"
    run(
        f"load-stored --root ~ --name old --file-format orc --table db.new {rename_args}"
    )
    assert (named("new").schema(), collect_travel_codes(named("new").read())) == (
        BOOKING_SCHEMA,
        [1],
    )


def test_orc_directory_can_be_loaded_read_and_streamed(
    spark, run, csv, named, tmp_path
):
    load_command = f"load-append --csv {csv} --table orc@~/bookings"
    run(
        load_command,
        load_command,
        "stream-filter --source orc@~/bookings --target db.served --checkpoint ~/1",
    )
    assert collect_travel_codes(spark.read.orc(str(tmp_path / "bookings"))) == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    assert collect_travel_codes(named("served").read()) == [1, 1]
    assert main(["write-manifest", "--table", f"orc@{tmp_path}/bookings"], spark) == 1


def test_numbered_load_can_be_rolled_back(run, csv, named):
    load_command = f"load-append --csv {csv} --table db.bookings"
    run(
        load_command,
        f"{load_command} --load-no 1",
        f"{load_command} --load-no 2",
        "roll-back --table db.bookings --load 1",
    )
    df = named("bookings").read()
    assert collect_multiset(df, "load_no", df.received_at.isNotNull()) == Counter(
        {(None, False): 3, (2, True): 3}
    )


def test_maintenance_commands(run, named, folder):
    table = named("bookings")
    table.append(
        bookings(booking(1), booking(2, user_code=9), booking(3, 20200101), booking(4))
    )
    table.append(bookings(booking(4, load_no=1), booking(5, load_no=2)))
    folder("changes", None).append(
        changes(change(1, "delete", 1), change(2, "forget", 0, user_code=9))
    )
    run(
        "compact --table db.bookings",
        "merge --table db.bookings --changes ~/changes",
        "erase --table db.bookings --changes ~/changes",
        "roll-back --table db.bookings --load 2",
        "archive --table db.bookings --target db.archive --through-day 20201231",
        "dedupe --source db.bookings --target db.distinct",
        "refresh-revenue --source db.bookings --target db.revenue --load 1",
        "count-guests --source db.bookings --target db.sketches --from-load 0",
    )
    assert collect_multiset(
        named("distinct").read(), "travel_code", "copies"
    ) == Counter([(4, 2)])
    assert collect_multiset(named("revenue").read(), "total") == Counter([(200,)])


def test_archive_supports_compaction_and_erasure(run, named, folder):
    named("bookings").append(
        bookings(booking(1, 20210104), booking(2), booking(3, user_code=9))
    )
    folder("changes", None).append(changes(change(1, "forget", None, user_code=9)))
    archive_command = "archive --table db.bookings --target db.archive --through-day"
    run(
        f"{archive_command} 20210104",
        f"{archive_command} 20210105",
        "compact --table db.archive",
    )
    run("erase --table db.archive --changes ~/changes")
    archive = named("archive", "month_key")
    assert (collect_travel_codes(archive.read()), len(list_stored_files(archive))) == (
        [1, 2],
        1,
    )


def test_streaming_commands(run, source, named, folder):
    source.append(bookings(booking(1), booking(2)))
    folder("changes", None).append(changes(change(1, "delete", 1)))
    folder("places", None).append(
        make_df("places", {"place": "Natal (RN)", "area_name": "Coast"})
    )
    run(
        "stream-filter --source db.source --target db.served --checkpoint ~/1",
        "stream-areas --source db.served --places ~/places --target db.areas --checkpoint ~/2",
        "stream-revenue --source db.served --target db.days --checkpoint ~/3",
        "stream-weeks --source db.source --target db.weeks --late db.late --checkpoint ~/4",
        "stream-distinct --source db.source --seen ~/seen --target db.once --checkpoint ~/5",
        "stream-changes --changes ~/changes --bookings db.source --change-log ~/log --target db.net"
        " --checkpoint ~/6",
        "stream-backfilled --source db.source --target db.backfilled --checkpoint ~/7",
        "stream-milestones --source db.source --outbox db.outbox --checkpoint ~/8 --cents 5 99999",
        "stream-heavy-hotels --source db.source --target db.heavy --checkpoint ~/9",
        "copy --source db.source --target db.merged --after-day 0",
        "stream-merge --changes ~/changes --change-log ~/merged_log --table db.merged --checkpoint ~/10",
    )
    assert collect_travel_codes(named("areas").read()) == [1, 2]
    for name in (
        "days",
        "weeks",
        "once",
        "net",
        "backfilled",
        "outbox",
        "heavy",
        "merged",
    ):
        assert named(name).read().count() == 1


def test_sql_streams_can_be_chained(run, source, named):
    for total in (100, 200):
        source.append(bookings(booking(1), booking(2, place="Ilha")))
        run(
            "stream-sql --source db.source --target db.first --partition-by day_key --checkpoint ~/1"
            " --query 'SELECT * FROM bookings WHERE travel_code = 1'",
            "stream-sql --source db.first --target db.sums --aggregate --checkpoint ~/2"
            " --view stays --query 'SELECT place, sum(total) AS total FROM stays GROUP BY place'",
            "stream-snapshots --source db.first --target db.snapshots --checkpoint ~/3",
        )
        assert collect_multiset(named("sums").read()) == Counter(
            [("Natal (RN)", total)]
        )
    assert collect_multiset(named("snapshots").read(), "total") == Counter(
        [(100,), (200,)]
    )


def test_saved_model_is_reused_without_retraining(spark, run, source, tmp_path):
    for price in (100, 900):
        source.append(bookings(booking(price=price), booking(day=20210205, price=None)))
        run(
            f"predict-price --table db.source --learn-to 2021-01-31 --model ~/model --output ~/{price}"
        )
        assert set(
            collect_multiset(
                spark.read.parquet(str(tmp_path / str(price))), "predicted_price"
            )
        ) == {(100,)}


REPORTS = {
    "bookings": [
        "check-totals --tolerance 1",
        "check-days --places @places",
        "check-arrivals",
        "check-loads",
        "check-codes",
        "check-places --places @places",
        "check-names",
        "check-copy --copy @bookings --columns travel_code total",
        "report-rollup",
        "report-hotels",
        "report-top-hotels --top 1",
        "report-rolling",
        "report-occupancy",
        "report-anomalies --spreads 2",
        "report-restatements --through-load 3",
        "report-prices",
        "report-price-index",
        "report-cohorts",
        "report-trips",
        "report-local-days --places @places",
        "predict-revenue --learn-from 2020-10-01 --learn-to 2021-10-31 --days 7",
        "predict-price --learn-to 2021-06-30",
        "predict-cancellations --changes @booking_changes --through-load 3",
        "predict-segments --count 3",
        "predict-hotels --count 2",
    ],
    "booking_changes": ["report-rebookings"],
    "revenue_snapshots": [
        "check-snapshots",
        "report-latest",
        "report-snapshot-changes --as-intervals",
    ],
}


@pytest.mark.parametrize(
    "line", [f"{line} --table @{name}" for name in REPORTS for line in REPORTS[name]]
)
def test_reports_run_on_stored_tables(spark, run, small_extract, tmp_path, line):
    run(re.sub(r"@(\w+)", rf"{small_extract}/\1.parquet", line) + " --output ~/result")
    assert not spark.read.parquet(str(tmp_path / "result")).isEmpty()


def test_plans_run_by_name(run, odd_extract, capsys):
    run(f"plan --name preview_bookings --data-dir {odd_extract}")
    assert "travel_code" in capsys.readouterr().out


def test_plans_are_listed_and_described_without_spark_session(capsys):
    with mock.patch("staylake.cli.main.build_session", side_effect=AssertionError):
        assert main(["plans"]) == main(["plans", "--name", "guest_trips"]) == 0
    output = capsys.readouterr().out
    assert "daily_revenue" in output and "one row per trip" in output


def test_failures_return_nonzero_exit_code(spark, source, namespace, tmp_path):
    source.append(bookings(booking()))
    missing_db_args = (
        f"--jdbc-url jdbc:derby:{tmp_path}/missing --rejects {namespace}.long"
    )
    for line in (
        f"load-append --csv {tmp_path}/missing.csv --table {namespace}.bookings",
        f"show --table {namespace}.missing --after-day 0",
        f"serve-snapshots --source {source.name} {missing_db_args} --checkpoint {tmp_path}/checkpoint",
        f"plan --name missing --data-dir {tmp_path}",
    ):
        assert main(line.split(), spark) == 1
    with pytest.raises(SystemExit, match="2"):
        main(["copy", "--source", "a"], spark)


def test_separate_processes_share_the_catalog(csv, tmp_path, monkeypatch):
    monkeypatch.setenv("PYTHONPATH", str(Path(staylake.__file__).parents[1]))

    def run_in_subprocess(line):
        command = [
            sys.executable,
            "-m",
            "staylake",
            *line.split(),
            "--conf",
            "spark.ui.enabled=false",
        ]
        return subprocess.run(
            command, cwd=tmp_path, capture_output=True, text=True, timeout=300
        )

    load_result = run_in_subprocess(
        f"load-append --csv {csv} --table lake.bookings --database-location lake.db"
    )
    show_result = run_in_subprocess(
        "show --table lake.bookings --after-day 20210104 --history"
    )
    assert (load_result.returncode, show_result.returncode) == (0, 0), (
        load_result.stderr + show_result.stderr
    )
    assert "Ilha" in show_result.stdout and "Natal" not in show_result.stdout
    assert (tmp_path / "lake.db" / "bookings" / "day_key=20210105").is_dir()


def test_exported_newline_round_trips_or_fails_the_load(
    spark, run, named, namespace, tmp_path, capsys
):
    named("bookings").append(bookings(booking(1, hotel_name="two\nlines")))
    run(
        "export --table db.bookings --folder ~/export",
        f"load-append --csv ~/export --table orc@{namespace}.appended",
        "load-overwrite --csv ~/export --table db.overwritten",
        "load-readable --csv ~/export --table db.readable --quarantine ~/quarantine",
    )
    for name in ("appended", "overwritten", "readable"):
        assert collect_multiset(named(name).read(), "hotel_name", "total") == {
            ("two\nlines", 100): 1
        }
    output = capsys.readouterr().out
    assert output.count("1 rows loaded into") == output.count("Natal (RN)") == 3
    assert named("appended").file_format == "orc"
    assert (
        main(
            [
                "load-new-codes",
                "--csv",
                f"{tmp_path}/export",
                "--table",
                f"{namespace}.new",
            ],
            spark,
        )
        == 1
    )


def test_derived_table_and_storage_layout_commands(run, named, folder):
    named("bookings").append(bookings(booking(1), booking(2)))
    folder("changes", None).append(changes(change(1, "delete", 2)))
    folder("places", None).append(make_df("places", {"place": "Natal (RN)"}))
    run(
        *[
            "keep-versions --bookings db.bookings --changes ~/changes --target ~/versions"
        ]
        * 2,
        "extend-star --source db.bookings --places ~/places --root ~/star",
        "stream-cancellations --changes ~/changes --bookings db.bookings --target db.matches --checkpoint ~/matching",
        "convert --table db.bookings --file-format orc",
        "cluster --source db.bookings --target ~/clustered --by travel_code place --file-count 4",
    )
    assert collect_multiset(
        folder("versions").read().filter("version = 0"), "ended_by"
    ) == Counter([(None,), ("delete",)])
    assert (
        collect_travel_codes(folder("star/facts").read())
        == collect_travel_codes(folder("clustered").read())
        == [1, 2]
    )
    assert collect_travel_codes(named("matches").read()) == [2]
