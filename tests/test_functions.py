"""Test edge cases of column expressions. The malformed input strings are synthetic."""

from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit, timestamp_millis, timestamp_seconds

from staylake.functions import dates, instants, money, parsing, repairs, text
from staylake.operators.bookings import parse_bookings
from staylake.operators.revenue import daily_revenue
from staylake.session import settings
from tests.extracts import INFINITY, NAN
from tests.helpers import make_df


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of ``cases`` to its value, and null to null."""

    def assert_cases(expression, cases, arrow_type=None):
        input_df = spark.createDataFrame(
            pa.table({"value": pa.array([*cases, None], arrow_type)})
        )
        *results, null_result = [
            row[0] for row in input_df.select(expression(col("value"))).collect()
        ]
        assert dict(zip(cases, results)) == cases
        assert null_result is None

    return assert_cases


def test_parse_integer_truncates_fractions_and_rejects_overflow(check):
    valid = {
        " 4 ": 4,
        "3.7": 3,
        "-3.7": -3,
        "+17": 17,
        "0" * 30 + "17": 17,
        "5.": 5,
        "-.5": 0,
    }
    boundaries = {
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        "2147483648": None,
    }
    invalid = [
        "",
        " ",
        "x",
        ".",
        "-",
        "2e1",
        "1,5",
        "- 4",
        "4\n",
        "\t4",
        "３",
        "1.2.3",
        "NULL",
    ]
    check(
        lambda c: parsing.parse_integer(c, "int"),
        valid | boundaries | dict.fromkeys(invalid),
    )


def test_parse_real_accepts_exponents_but_rejects_other_java_float_syntax(check):
    valid = {
        " 120.50 ": 120.5,
        "1.205000e+02": 120.5,
        "-.5": -0.5,
        "2E1": 20.0,
        "1e-60": 0.0,
    }
    invalid = [
        "1e39",
        "NaN",
        "Infinity",
        "1f",
        "1d",
        "0x1p3",
        "120,50",
        "R$ 120.50",
        "e5",
        "1e",
    ]
    check(parsing.parse_real, valid | dict.fromkeys(invalid))


def test_parse_date_requires_valid_date_in_exact_format(check):
    invalid = [
        "02/29/2021",
        "13/45/2020",
        "9/6/2021",
        "09/06/21",
        "2021-09-06",
        " 09/06/2021",
    ]
    invalid += ["09/06/2021 10:00", "09/06/2021\n", "01/01/0000"]
    valid = {"02/29/2024": date(2024, 2, 29), "10/10/1582": date(1582, 10, 10)}
    check(parsing.parse_date, valid | dict.fromkeys(invalid))


def test_amounts_are_repaired_unless_ambiguous(check):
    repaired = {
        "R$ 120.50": 120.5,
        "120,5": 120.5,
        "R$-1.205,50": -1205.5,
        "1.205e2": 120.5,
    }
    ambiguous = ["1,205", "1,205.50", "12.05,50", "US$ 5"]
    check(
        lambda c: parsing.parse_real(repairs.repair_amount(c)),
        repaired | dict.fromkeys(ambiguous),
    )


def test_dates_are_repaired_unless_ambiguous(check):
    variants = [
        "09/06/2021",
        " 9/6/2021",
        "2021-09-06",
        "2021-09-06T23:59:59",
        "09/6/2021 7:05",
    ]
    cases = dict.fromkeys(variants, date(2021, 9, 6))
    ambiguous = ["09/06/21", "2021-09-06T23:59:59Z", "06.09.2021", "2/30/2021"]
    check(
        lambda c: parsing.parse_date(repairs.repair_date(c)),
        cases | dict.fromkeys(ambiguous),
    )


def test_parse_date_with_custom_pattern(check):
    cases = {"06.09.2021": date(2021, 9, 6), "06x09x2021": None}
    check(lambda c: parsing.parse_date(c, "dd.MM.yyyy"), cases)
    with pytest.raises(ValueError):
        parsing.parse_date(lit(""), "MM/yy")


def test_totals_keep_float32_value_when_summed(spark):
    [row] = daily_revenue(
        parse_bookings(make_df("bookings_raw", {"total": "313.02"}))
    ).collect()
    assert tuple(row) == (None, None, None, 313.0199890136719)


def test_cents_rounds_half_away_from_zero(check):
    cases = {
        0.125: 13,
        -0.125: -13,
        313.02: 31302,
        -0.004: 0,
        NAN: None,
        -INFINITY: None,
    }
    check(money.cents, cases, pa.float32())


def test_format_amount_uses_two_decimals_and_no_exponent(check):
    cases = {
        313.02: "313.02",
        2.5e7: "25000000.00",
        -0.001: "0.00",
        0.07: "0.07",
        NAN: None,
    }
    check(money.format_amount, cases | {2.0**54: "18014398509481984.00"}, pa.float32())


def test_calendar_keys(check):
    new_year = date(2021, 1, 1)
    check(dates.day_key, {date(2021, 12, 27): 20211227, new_year: 20210101})
    check(dates.week_start, {new_year: date(2020, 12, 28)})
    check(
        lambda c: dates.month_number_to_date(dates.month_number(c)),
        {date(2020, 12, 31): date(2020, 12, 1)},
    )


def test_epoch_unit_is_inferred_from_string_length(check):
    check(
        instants.epoch_unit,
        {9_999_999_999: "s", 10**10: "ms", -(10**9): "ms", 1 - 10**9: "s"},
    )


def test_normalize_epoch_returns_null_when_out_of_range(check):
    cases = {
        1_640_566_923_456: "2021-12-27T01:02:03.456+0000",
        -1: "1969-12-31T23:59:59.000+0000",
        253_402_300_799_999: "9999-12-31T23:59:59.999+0000",
        -62_135_596_800_000: "0001-01-01T00:00:00.000+0000",
        # This wall-clock time falls in the session time zone's DST gap.
        1_630_801_800: "2021-09-05T00:30:00.000+0000",
        253_402_300_800_000: None,
        -(2**63): None,
    }
    check(lambda c: instants.format_iso(instants.normalize_epoch(c)), cases)


def test_format_iso_includes_effective_utc_offset(check):
    cases = {
        "America/Sao_Paulo": "2021-12-26T22:02:03.456-0300",
        "Asia/Kathmandu": "2021-12-27T06:47:03.456+0545",
        "America/St_Johns": "2021-12-26T21:32:03.456-0330",
    }
    check(
        lambda zone: instants.format_iso(
            timestamp_millis(lit(1_640_566_923_456)), zone
        ),
        cases,
    )


def test_day_bounds_handles_dst_gap_at_midnight(check):
    def format_bounds(day):
        zone = lit("America/Santiago")
        formatted = [
            instants.format_iso(bound, zone) for bound in instants.day_bounds(day, zone)
        ]
        return concat(formatted[0], lit(" "), formatted[1])

    check(
        format_bounds,
        {date(2021, 9, 5): "2021-09-05T01:00:00.000-0300 2021-09-06T00:00:00.000-0300"},
    )


def test_only_iana_names_are_valid_time_zones(spark, check):
    valid = dict.fromkeys(["UTC", "Europe/London", "Etc/GMT+3", "EST"], True)
    invalid = dict.fromkeys(
        ["", "+03:00", "PST", "europe/london", "SystemV/EST5", "Mars"], False
    )
    check(lambda name: instants.is_iana_zone(spark, name), valid | invalid)


def test_truncate_text_counts_code_points(check):
    check(
        lambda c: text.truncate_text(c, 20),
        {"🌴" * 20: "🌴" * 20, "🌴" * 21: "🌴" * 17 + "..."},
    )


def test_plain_form_preserves_accented_characters_and_their_case(check):
    check(text.plain_form, {" Hotel\N{NO-BREAK SPACE}ÁGUA\t": "hotelÁgua\t"})


def test_header_names_handles_quoted_csv_fields(check):
    long_field = 'a"' * 20_000
    cases = {
        ",a,,": [None, "a", None, None],
        '"a,b","say ""hi""","", c ': ["a,b", 'say "hi"', None, " c "],
        '"' + long_field.replace('"', '""') + '",z': [long_field, "z"],
    }
    check(text.header_names, cases)


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/New_York", "America/Santiago"]
)
def test_offset_is_correct_when_utc_or_local_time_falls_in_session_dst_gap(
    spark, session_zone
):
    zone = ZoneInfo("America/Sao_Paulo")
    timestamps = [
        datetime(2021, month, day, hour, 47, tzinfo=UTC)
        for month, day in ((3, 14), (9, 5))
        for hour in range(8)
    ]
    iso_cols = [
        instants.format_iso(timestamp_seconds(lit(ts.timestamp())), lit(zone.key))
        for ts in timestamps
    ]
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        actual = list(spark.range(1).select(iso_cols).first())
    assert actual == [
        ts.astimezone(zone).strftime("%Y-%m-%dT%H:%M:%S.000%z") for ts in timestamps
    ]


def test_cents_raises_descriptive_error_on_overflow(spark):
    with pytest.raises(Exception, match="too large to count in cents"):
        spark.range(1).select(money.cents((col("id") + 1e18).cast("float"))).collect()
