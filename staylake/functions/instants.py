"""Conversions between epoch values, timestamps and local time.

The time zone is always passed as an argument and may vary per row. Results do not depend on the
session or system time zone.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    concat,
    convert_timezone,
    date_add,
    date_from_unix_date,
    expr,
    floor,
    hour,
    lit,
    lpad,
    make_timestamp,
    minute,
    month,
    second,
    split,
    struct,
    timestamp_add,
    timestamp_millis,
    to_csv,
    unix_date,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
    year,
)

from staylake.jvm import get_java_class

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# The first millisecond of year 1 and the last of year 9999.
_MIN_EPOCH_MS = -62_135_596_800_000
_MAX_EPOCH_MS = 253_402_300_799_999

# ISO 8601 with milliseconds; the UTC offset is appended separately as +HHmm.
_ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# IANA zones that Spark accepts although Java does not list them.
_FIXED_OFFSET_ZONES = ("EST", "HST", "MST")


def epoch_unit(epoch: Column) -> Column:
    """Infer the epoch unit: ``ms`` if the value exceeds ten characters including any minus sign, else ``s``."""
    is_seconds = epoch.between(-999_999_999, 9_999_999_999)
    return when(is_seconds, "s").when(~is_seconds, "ms")


def epoch_millis(epoch: Column) -> Column:
    """Convert a column of mixed epoch seconds and milliseconds to epoch milliseconds."""
    return when(epoch_unit(epoch) == "s", epoch.cast("bigint") * 1000).otherwise(epoch)


def normalize_epoch(epoch: Column) -> Column:
    """Convert epoch seconds or milliseconds to a timestamp, or null outside the years 1 to 9999."""
    millis = epoch_millis(epoch)
    return timestamp_millis(when(millis.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS), millis))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return date_from_unix_date(floor(unix_millis(timestamp) / DAY_MS).cast("int"))


def to_local_timestamp(timestamp: Column, zone: Column | None = None) -> Column:
    """Convert a timestamp to local time in ``zone`` (UTC by default), as ``TIMESTAMP_NTZ``."""
    unix_epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(timestamp), unix_epoch)
    return utc_ntz if zone is None else convert_timezone(lit("UTC"), zone, utc_ntz)


def format_date(local_time: Column, pattern: str) -> Column:
    """Format a date or local timestamp using a Spark datetime pattern with no time zone fields."""
    # date_format would convert through the session time zone and shift times that fall in a DST gap.
    options = {"timestampNTZFormat": pattern, "sep": "\x1f"}
    return when(
        local_time.isNotNull(),
        to_csv(struct(local_time.cast("timestamp_ntz")), options),
    )


def format_instant(
    timestamp: Column, pattern: str, zone: Column | None = None
) -> Column:
    """Format a timestamp as local time in ``zone``; see :func:`format_date`."""
    return format_date(to_local_timestamp(timestamp, zone), pattern)


def format_iso(timestamp: Column, zone: Column | None = None) -> Column:
    """Text like ``2021-12-26T22:02:03.456-0300``, with the offset in force at the instant."""
    offset_minutes = (
        (
            _local_epoch_seconds(to_local_timestamp(timestamp, zone))
            - unix_seconds(timestamp)
        )
        / 60
    ).cast("int")
    offset_hhmm = floor(F.abs(offset_minutes) / 60) * 100 + F.abs(offset_minutes) % 60
    return concat(
        format_instant(timestamp, _ISO_PATTERN, zone),
        when(offset_minutes < 0, "-").otherwise("+"),
        lpad(offset_hhmm.cast("string"), 4, "0"),
    )


def day_bounds(date: Column, zone: Column | None = None) -> tuple[Column, Column]:
    """Return the start timestamps of a local date and of the following date.

    The bounds are not always 24 hours apart. If midnight falls in a DST gap, the day starts after the gap.
    """
    zero, zone = lit(0), lit("UTC") if zone is None else zone

    def start_of_day(day: Column) -> Column:
        return make_timestamp(year(day), month(day), F.day(day), zero, zero, zero, zone)

    return start_of_day(date), start_of_day(date_add(date, 1))


def is_iana_zone(spark: SparkSession, zone_id: Column) -> Column:
    """Check whether ``zone_id`` is an IANA time zone ID. Offsets and abbreviations are rejected."""
    available_ids = (
        get_java_class(spark, "java.time.ZoneId").getAvailableZoneIds().toString()
    )
    zones = [
        zone
        for zone in available_ids.strip("[]").split(", ")
        if not zone.startswith("SystemV/")
    ]
    return array_contains(
        split(lit(" ".join([*zones, *_FIXED_OFFSET_ZONES])), " "), zone_id
    )


def _local_epoch_seconds(local_time: Column) -> Column:
    """Convert a local timestamp to whole seconds since 1970. A cast would apply the session time zone."""
    hours = unix_date(local_time.cast("date")).cast("bigint") * 24 + hour(local_time)
    return (hours * 60 + minute(local_time)) * 60 + second(local_time)
