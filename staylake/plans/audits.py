"""Data quality audit plans for deliveries, bookings and derived tables."""

from pyspark.sql import DataFrame, SparkSession

from staylake.operators import comparison, quality
from staylake.operators.deliveries import check_delivery_structure
from staylake.operators.hotel_names import cluster_hotel_names
from staylake.operators.places import find_unmatched_places
from staylake.plans.shared_sql import (
    NAME_WITHIN_LIMIT_SQL,
    RECEIVED_UTC_SQL,
    SPLIT_LINES_SQL,
    SUM_TOTAL_SQL,
    PARSE_EXPRS,
    day_key_sql,
    matching_names_sql,
)
from staylake.schemas import CSV_HEADER, RAW_COLUMNS, SERVED_PLACES
from staylake.sources.scans import read_extract

_PARSED_COLUMN_EXPRS = {
    name: expr
    for name, expr in PARSE_EXPRS.items()
    if name not in ("hotel_name", "place")
}
_PARSED_COLUMN_EXPRS["booking_date"] = day_key_sql(PARSE_EXPRS["booking_date"])
COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count(field) AS missing,
           count(field) - count(number) AS unreadable, count(number) AS readable,
           min(number)::DOUBLE AS min_value, max(number)::DOUBLE AS max_value
    FROM (SELECT nullif({name}, '') AS field, {expr} AS number FROM bookings_raw)
    """ for name, expr in _PARSED_COLUMN_EXPRS.items())


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw export to count the values that a load would silently convert to null.

    Returns one row per numeric or date column, with counts of missing, unparseable and parseable
    values, and the minimum and maximum parsed value.
    """
    return quality.profile_columns(read_extract(spark, data_dir, "bookings_raw"))


DELIVERY_STRUCTURE_SQL = f"""
WITH split AS (SELECT *, trim(line_text, ' ') = '' AS blank FROM ({SPLIT_LINES_SQL})),
checked AS (
    SELECT l.*, h.line_text AS header, l.line_no <> 1 AND NOT l.blank AS is_data,
           coalesce(len(h.fields), 0)::INTEGER AS header_fields,
           coalesce(list_sort([f FOR f IN h.fields IF f IN {tuple(CSV_HEADER.values())}])
                    = {sorted(CSV_HEADER.values())}, false) AS header_ok
    FROM split l LEFT JOIN split h ON h.file_id = l.file_id AND h.line_no = 1 AND NOT h.blank)
SELECT file_id, header_fields, header_ok,
       count(*) FILTER (line_no <> 1 AND blank) AS blank_lines,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND len(fields) < header_fields) AS short_lines,
       count(*) FILTER (is_data AND len(fields) > header_fields) AS long_lines,
       count(*) FILTER (is_data AND line_text = header) AS repeated_headers
FROM checked GROUP BY file_id, header_fields, header_ok
"""


def delivery_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the structure of each delivered file before it is loaded.

    Loaders silently fill missing columns and fields with nulls. Returns one row per file, with whether
    its header is complete and its counts of blank, short, long and repeated header lines.
    """
    return check_delivery_structure(read_extract(spark, data_dir, "booking_lines"))


DAY_GAPS_SQL = """
SELECT place, previous + 1 AS gap_start, booking_date - 1 AS gap_end,
       (booking_date - previous - 1)::INTEGER AS missing_days
FROM (SELECT *, lag(booking_date) OVER (PARTITION BY place ORDER BY booking_date) AS previous
      FROM (SELECT DISTINCT place, booking_date FROM bookings SEMI JOIN places USING (place)))
WHERE booking_date - previous > 1
"""


def missing_day_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a known place has no bookings.

    A gap usually indicates a missing delivery. Returns one row per place and gap, with its start and
    end dates.
    """
    bookings, places = (
        read_extract(spark, data_dir, name) for name in ("bookings", "places")
    )
    return quality.find_date_gaps(bookings, places)


ARRIVAL_LAGS_SQL = f"""
SELECT load_no,
       CASE WHEN days > 30 THEN '31+' WHEN days > 7 THEN '8-30' WHEN days > 1 THEN '2-7'
            WHEN days >= 0 THEN '0-1' WHEN days < 0 THEN 'early' ELSE 'unknown' END AS lag_band,
       count(*) AS row_count, count(DISTINCT day_key) AS days_touched, {SUM_TOTAL_SQL} AS total
FROM (SELECT *, {RECEIVED_UTC_SQL}::DATE - booking_date AS days FROM bookings)
GROUP BY load_no, lag_band
"""


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of each load's bookings and the number of daily partitions affected.

    Useful for sizing the grace period and diagnosing why loads produce small files. Returns one row
    per load and lag bucket.
    """
    return quality.summarize_arrival_lags(read_extract(spark, data_dir, "bookings"))


MISMATCHED_TOTALS_SQL = """
SELECT travel_code, hotel_name, booking_date, staying_days, price, total,
       price::DOUBLE * staying_days AS expected_total, total::DOUBLE - expected_total AS difference,
       CASE WHEN staying_days < 1 THEN 'bad_nights' WHEN total < 0 THEN 'refund'
            WHEN difference < 0 THEN 'under' ELSE 'over' END AS finding
FROM bookings WHERE isfinite(price) AND isfinite(total) AND abs(difference) > 0.05
"""


def total_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings whose total differs from price times nights, before they distort revenue.

    Returns each mismatch with the expected total, the difference and a ``finding``: invalid night
    count, refund, underbilled or overbilled.
    """
    return quality.find_total_mismatches(read_extract(spark, data_dir, "bookings"))


def hotel_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of each hotel's name, which would otherwise split its revenue.

    Names within a place are clustered if they differ only in case or spacing, or are transitively
    linked by single typos. Returns each place and name with its cluster's most booked spelling and size.
    """
    return cluster_hotel_names(read_extract(spark, data_dir, "bookings"))


def _normalize_text_sql(expr: str) -> str:
    return f"translate(lower(strip_accents({expr})), ' ' || chr(160), '')"


UNMATCHED_PLACES_SQL = f"""
WITH spellings AS (
    SELECT place, count(*) AS row_count, {SUM_TOTAL_SQL} AS total
    FROM bookings ANTI JOIN places USING (place) WHERE place IS NOT NULL GROUP BY place),
meanings AS (
    SELECT s.place, CASE WHEN count(*) = 1 THEN min(p.place) END AS likely_place
    FROM spellings s JOIN places p ON {_normalize_text_sql("s.place")}
        IN ({_normalize_text_sql("p.place")}, {_normalize_text_sql("split_part(p.place, '(', 1)")})
    GROUP BY s.place)
SELECT place, likely_place, coalesce(likely_place IN {SERVED_PLACES}, false) AS served, row_count, total
FROM spellings LEFT JOIN meanings USING (place)
"""


def misspelt_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue that place filters and area routing miss because of misspelt places.

    Both use exact matching, so these bookings are silently dropped. Returns one row per unmatched
    spelling, with the ``likely_place``, whether that place is ``served``, the row count and revenue.
    """
    bookings, places = (
        read_extract(spark, data_dir, name) for name in ("bookings", "places")
    )
    return find_unmatched_places(bookings, places)


_COLUMN_CONFLICT_CONDITIONS = {
    name: f"count(DISTINCT [{name}]) > 1" for name in RAW_COLUMNS
}
CODE_CONFLICTS_SQL = f"""
SELECT travel_code, count(*) AS row_count, {matching_names_sql(_COLUMN_CONFLICT_CONDITIONS)} AS differing_columns
FROM bookings WHERE travel_code IS NOT NULL GROUP BY travel_code HAVING differing_columns <> ''
"""


def conflicting_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find travel codes shared by bookings with conflicting values.

    Deduplication keeps all of these bookings, and a single correction or cancellation replaces them
    all. Returns one row per conflicting code, with its row count and ``differing_columns``.
    """
    return comparison.find_conflicting_codes(read_extract(spark, data_dir, "bookings"))


LOAD_DRIFT_SQL = f"""
WITH loads AS (
    SELECT load_no, count(*) AS row_count,
           count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in RAW_COLUMNS)}) AS missing_value,
           count(*) FILTER (NOT {NAME_WITHIN_LIMIT_SQL}) AS overlong_name,
           count(*) FILTER (staying_days < 1 OR staying_days > 365) AS impossible_nights,
           count(*) FILTER (total <= 0) AS total_not_positive,
           count(*) FILTER ({RECEIVED_UTC_SQL}::DATE - booking_date > 7) AS late_arrival
    FROM bookings GROUP BY load_no)
SELECT *, flawed_rows / row_count AS share,
       sum(flawed_rows) OVER earlier / sum(row_count) OVER earlier AS earlier_share,
       coalesce(flawed_rows > 2 * earlier_share * row_count + 4 * sqrt(earlier_share * row_count + 1), false)
           AS drifted
FROM (UNPIVOT loads ON * EXCLUDE (load_no, row_count) INTO NAME flaw VALUE flawed_rows)
WINDOW earlier AS (PARTITION BY flaw ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads with a significantly higher error rate than earlier loads as rollback candidates.

    Loaders keep invalid rows, so upstream failures are only visible in quality metrics. Returns one row
    per load and ``flaw`` type, with its rate, the rate across earlier loads and a ``drifted`` flag.
    """
    return comparison.detect_load_drift(read_extract(spark, data_dir, "bookings"))
