"""Shared DuckDB SQL fragments used to build the plans' reference queries."""

from staylake.schemas import BOOKING_COLUMNS, CSV_HEADER, MAX_NAME_LENGTH, SERVED_PLACES

BOOKING_COLUMNS_SQL = ", ".join(BOOKING_COLUMNS)
RAW_COLUMNS_SQL = ", ".join(CSV_HEADER)
IS_SERVED_SQL = f"place IN {SERVED_PLACES}"
NAME_WITHIN_LIMIT_SQL = f"coalesce(length(hotel_name), 0) <= {MAX_NAME_LENGTH}"
SUM_TOTAL_SQL = "sum(total::DOUBLE)"
TOTAL_CENTS_SQL = (
    "(CASE WHEN isfinite(total) THEN round(total::DOUBLE * 100) END)::BIGINT"
)
MONTH_START_SQL = "date_trunc('month', booking_date)::DATE"
RECEIVED_UTC_SQL = "make_timestamp(epoch_us(received_at))"
SENT_MS_SQL = "CASE WHEN length(sent_epoch::VARCHAR) > 10 THEN sent_epoch ELSE sent_epoch * 1000 END"


def day_key_sql(date_expr: str) -> str:
    """Build an expression that converts a date to a yyyyMMdd integer."""
    return f"strftime({date_expr}, '%Y%m%d')::INTEGER"


def matching_names_sql(conditions: dict[str, str]) -> str:
    """Build an expression for the comma-separated names whose condition is true."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {cases})"


def _parse_integer_sql(column: str, sql_type: str) -> str:
    digits_expr = (
        f"regexp_replace(split_part(trim({column}, ' '), '.', 1), '^([+-]?)', '\\10')"
    )
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_cast({digits_expr} AS {sql_type}) END"


def _parse_float_sql(column: str) -> str:
    cast_expr = f"try_cast(trim({column}, ' ') AS FLOAT)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


# Maps each raw column to the SQL expression that parses it.
PARSE_EXPRS = {
    "travel_code": _parse_integer_sql("travel_code", "BIGINT"),
    "user_code": _parse_integer_sql("user_code", "BIGINT"),
    "hotel_name": "nullif(hotel_name, '')",
    "place": "nullif(place, '')",
    "staying_days": _parse_integer_sql("staying_days", "INTEGER"),
    "price": _parse_float_sql("price"),
    "total": _parse_float_sql("total"),
    "booking_date": """CASE WHEN regexp_full_match(booking_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
        AND NOT ends_with(booking_date, '0000') THEN try_strptime(booking_date, '%m/%d/%Y')::DATE END""",
}


def parse_bookings_sql(source: str, *passthrough_columns: str) -> str:
    """Build a query that parses the raw table or subquery ``source`` into typed bookings."""
    select_list = ", ".join(
        [
            *(f"{expr} AS {name}" for name, expr in PARSE_EXPRS.items()),
            *passthrough_columns,
        ]
    )
    return f"SELECT *, {day_key_sql('booking_date')} AS day_key FROM (SELECT {select_list} FROM {source})"


SPLIT_LINES_SQL = """
SELECT *, [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
           FOR f IN regexp_extract_all(',' || line_text, ',((?:"[^"]*")*[^,]*)', 1)] AS fields
FROM booking_lines
"""


def delivered_fields_sql(column_to_header: dict[str, str]) -> str:
    """Build a query that splits the data lines of ``booking_lines`` into string columns by header."""
    select_exprs = [
        f"l.fields[list_position(h.fields, '{header}')] AS {column}"
        for column, header in column_to_header.items()
    ]
    return f"""
    WITH split AS ({SPLIT_LINES_SQL})
    SELECT l.file_id, l.line_no, {", ".join(select_exprs)}
    FROM split l LEFT JOIN split h ON h.file_id = l.file_id AND h.line_no = 1
    WHERE l.line_no <> 1 AND trim(l.line_text, ' ') <> ''
    """


DELIVERED_BOOKINGS_QUERY = parse_bookings_sql(f"({delivered_fields_sql(CSV_HEADER)})")
EXPORTED_BOOKINGS_QUERY = parse_bookings_sql("bookings_raw")

CORRECTED_BOOKINGS_QUERY = f"""
WITH latest AS (
    SELECT * FROM booking_changes
    WHERE travel_code IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY travel_code ORDER BY {SENT_MS_SQL} DESC NULLS LAST, change_id DESC) = 1)
SELECT {BOOKING_COLUMNS_SQL} FROM bookings ANTI JOIN latest USING (travel_code)
UNION ALL
SELECT {RAW_COLUMNS_SQL}, {day_key_sql("booking_date")} FROM latest WHERE change_type = 'upsert'
"""
