"""Builders for small test extracts. All names and corrupted text are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staylake.schemas import CSV_HEADER, RAW_COLUMNS

_BOOKING_TYPES = {
    "travel_code": pa.int64(),
    "user_code": pa.int64(),
    "hotel_name": pa.string(),
    "place": pa.string(),
    "staying_days": pa.int32(),
    "price": pa.float32(),
    "total": pa.float32(),
    "booking_date": pa.date32(),
}
_ARRIVAL_TYPES = {
    "day_key": pa.int32(),
    "load_no": pa.int32(),
    "received_at": pa.timestamp("us", "UTC"),
}
_CHANGE_TYPES = {
    "change_id": pa.int64(),
    "change_type": pa.string(),
    "sent_epoch": pa.int64(),
}
_REVENUE_TYPES = {
    "hotel_name": pa.string(),
    "booking_date": pa.date32(),
    "total": pa.float64(),
}
TABLE_SCHEMAS = {
    "bookings": _BOOKING_TYPES | _ARRIVAL_TYPES,
    "bookings_raw": dict.fromkeys(RAW_COLUMNS, pa.string()),
    "booking_lines": {
        "file_id": pa.int64(),
        "line_no": pa.int32(),
        "line_text": pa.string(),
    },
    "booking_changes": _CHANGE_TYPES | _BOOKING_TYPES | {"replaces_code": pa.int64()},
    "revenue_snapshots": {"update_ms": pa.int64()} | _REVENUE_TYPES,
    "places": dict.fromkeys(["place", "area_name", "time_zone"], pa.string()),
    "part": {"p_partkey": pa.int64(), "p_name": pa.string()},
}
HEADER_LINE = ",".join(CSV_HEADER.values())

NAN, INFINITY = float("nan"), float("inf")
HOTEL_NAMES = [
    *["Hotel Aurora"] * 8,
    *[
        "Hotel Aurora ",
        "hotel aurora",
        "Hotel Aurorá",
        'O\'Hara, "Annex"',
        "back\\slash",
        "NULL",
    ],
    *["two\nlines", "#1 Inn", " ", "", None, "🌴" * 100, "x" * 101],
]
PLACES = [
    *["Natal (RN)"] * 4,
    "Sao Paulo (SP)",
    "natal (rn)",
    "Ilha (XA)",
    "Vale (XB)",
    "",
    None,
]
DATES = [
    *[date(2021, 9, 5)] * 3,
    *[date(2020, 10, 10), date(2020, 12, 31), date(2021, 1, 1), date(2021, 1, 2)],
    *[date(2021, 10, 10), date(2021, 10, 11), date(1969, 12, 31), None],
]
AMOUNTS = [*[313.02, 120.5, 9999.99, 80.0] * 6, -50.25, 0.0, -0.0, 2.5e7, None, None]
NUMBER_STRINGS = [
    *[
        "",
        " 4 ",
        "3.7",
        "-.5",
        "5.",
        ".",
        "+17",
        "00017",
        "2e1",
        "1e39",
        "NaN",
        "1f",
        "0x10",
        "３",
    ],
    *[
        "120,50",
        "4\t",
        "2147483648",
        "9223372036854775808",
        "-9223372036854775808",
        None,
    ],
]
DATE_STRINGS = [
    "02/30/2021",
    "9/6/2021",
    " 09/06/2021",
    "09/06/21",
    "01/01/0000",
    "",
    None,
]
EPOCHS = [
    0,
    9_999_999_999,
    10**10,
    -(10**9),
    -999_999_999,
    2**62,
    1_630_814_400,
    1_630_814_400_000,
]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table_name]))


def write_extract(folder: Path, **tables: list[dict]) -> str:
    """Write every extract table as Parquet, leaving those not in ``tables`` empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def booking(code: int | None = 1, day: int | None = 20210105, **overrides) -> dict:
    """Build a default booking record with the given overrides."""
    return {
        "travel_code": code,
        "user_code": 7,
        "hotel_name": "Hotel Aurora",
        "place": "Natal (RN)",
        "staying_days": 1,
        "price": 100.0,
        "total": 100.0,
        "booking_date": day and date.fromisoformat(str(day)),
        "day_key": day,
        "load_no": 0,
        "received_at": datetime(2021, 1, 5, tzinfo=UTC),
    } | overrides


def change(
    change_id: int,
    change_type: str,
    code: int | None,
    sent: int | None = 1,
    **overrides,
) -> dict:
    change_fields = {
        "change_id": change_id,
        "change_type": change_type,
        "sent_epoch": sent,
    }
    return booking(code, **overrides) | change_fields


def make_line_records(lines_by_file: dict[int, list[str]]) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate up to a few hundred rows per table, most of them edge cases."""
    rng = random.Random(seed)
    bookings = [_generate_booking(rng) for _ in range(300)]
    bookings += [
        booking(total=amount, hotel_name=str(amount)) for amount in (NAN, INFINITY)
    ]
    bookings += [row | {"load_no": 6} for row in rng.choices(bookings, k=40)]
    changes = [_generate_change(rng, change_id) for change_id in range(-5, 80)]
    places = [
        ("Natal (RN)", "Islands / Overseas", "America/Santiago"),
        ("Sao Paulo (SP)", "", "Asia/Kathmandu"),
        ("Ilha (XA)", "São Tomé 100%", "+03:00"),
        ("Vale (XB)", None, None),
    ]
    return {
        "bookings": bookings,
        "bookings_raw": [_generate_raw_fields(rng) for _ in range(300)]
        + [dict.fromkeys(RAW_COLUMNS)],
        "booking_lines": _generate_lines(rng),
        "booking_changes": changes + changes[:10],
        "revenue_snapshots": _generate_snapshots(rng),
        "places": [dict(zip(TABLE_SCHEMAS["places"], place)) for place in places],
        "part": [{"p_partkey": 1, "p_name": None}, {"p_partkey": 2, "p_name": "anvil"}],
    }


def _generate_booking(rng: random.Random) -> dict:
    day = rng.choice(DATES)
    midnight = datetime.fromisoformat(f"{day or DATES[0]}T00:00Z")
    return {
        "travel_code": rng.choice([None, 2**62, *range(60)]),
        "user_code": rng.choice([None, *range(30)]),
        "hotel_name": rng.choice(HOTEL_NAMES),
        "place": rng.choice(PLACES),
        "staying_days": rng.choice([1, 1, 1, 2, 3, 35, 365, 366, 0, -1, None]),
        "price": rng.choice([*AMOUNTS, NAN, INFINITY]),
        "total": rng.choice(AMOUNTS),
        "booking_date": day,
        "day_key": int(f"{day:%Y%m%d}") if day and rng.random() > 0.05 else None,
        "load_no": rng.choice([-1, 5, 6, 9]),
        "received_at": midnight
        + timedelta(hours=rng.choice([-1, 0, 3, 4, 47, 48, 191, 192, 900])),
    }


def _generate_change(rng: random.Random, change_id: int) -> dict:
    return _generate_booking(rng) | {
        "change_id": change_id,
        "change_type": rng.choice(
            [*["upsert"] * 6, "delete", "delete", "forget", "UPSERT", None]
        ),
        "sent_epoch": rng.choice([*EPOCHS, None]),
        "replaces_code": rng.choice([None, *range(60)]),
    }


def _generate_raw_fields(rng: random.Random) -> dict:
    def sample_value(valid_value: str, edge_cases: list) -> str | None:
        return valid_value if rng.random() < 0.75 else rng.choice(edge_cases)

    return {
        "travel_code": sample_value(str(rng.randrange(40, 100)), NUMBER_STRINGS),
        "user_code": sample_value("7", NUMBER_STRINGS),
        "hotel_name": rng.choice(HOTEL_NAMES),
        "place": rng.choice(PLACES),
        "staying_days": sample_value("2", NUMBER_STRINGS),
        "price": sample_value("156.51", NUMBER_STRINGS),
        "total": sample_value("313.02", NUMBER_STRINGS),
        "booking_date": sample_value(
            rng.choice(["09/05/2021", "01/02/2021", "02/29/2024"]), DATE_STRINGS
        ),
    }


def _generate_lines(rng: random.Random) -> list[dict]:
    def format_csv_field(text: str | None) -> str:
        text = text or ""
        needs_quotes = any(char in text for char in ',"\n') or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def generate_csv_lines(columns: dict[str, str]) -> list[str]:
        header = ",".join(map(format_csv_field, columns.values()))
        lines = []
        for _ in range(30):
            values = _generate_raw_fields(rng) | {
                "channel": rng.choice(["web", "Web", ""]),
                "note": "n/a",
            }
            fields = [
                *(format_csv_field(values[column]) for column in columns),
                "surplus",
            ]
            lines.append(",".join(fields[: rng.choice([-1, -1, -1, 3, None])]))
        return [header, *lines[:10], "", "   ", header, *lines[10:]]

    base_lines = generate_csv_lines(CSV_HEADER)
    return make_line_records(
        {
            -3: base_lines,
            2: generate_csv_lines(dict(reversed(CSV_HEADER.items()))),
            3: [HEADER_LINE],
            5: base_lines,
            8: [base_lines[0], *reversed(base_lines[1:])],
            9: generate_csv_lines(
                {"note": "note"} | CSV_HEADER | {"channel": "channel"}
            ),
            10: [HEADER_LINE],
        }
    )


def _generate_snapshots(rng: random.Random) -> list[dict]:
    new_year_ms = 1_640_995_200_000
    day_ms = 86_400_000
    return [
        {
            "update_ms": new_year_ms + offset_ms,
            "hotel_name": rng.choice(HOTEL_NAMES),
            "booking_date": rng.choice(DATES[1:]),
            "total": rng.choice([*[1.5] * 10, 2.5, -3.0, None, NAN, INFINITY]),
        }
        for offset_ms in (
            -3 * day_ms,
            -3 * day_ms + 200,
            -400,
            -1,
            0,
            200,
            400,
            day_ms - 1,
        )
        for _ in range(rng.choice([10, 120, 120]))
    ]
