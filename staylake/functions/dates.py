"""Calendar key expressions. They use only date arithmetic, so results are independent of time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    dayofmonth,
    lit,
    make_date,
    month,
    trunc,
    year,
)


def day_key(date: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer, used as the table partition key."""
    return month_key(date) * 100 + dayofmonth(date)


def month_key(date: Column | str) -> Column:
    """Return the date's month as a yyyyMM integer."""
    return year(date) * 100 + month(date)


def day_key_to_month_key(key: Column) -> Column:
    """Convert a yyyyMMdd day key to a yyyyMM month key."""
    return (key / 100).cast("int")


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return trunc(date, "month")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def month_number(date: Column | str) -> Column:
    """Return the months since the start of year 0. Subtracting two values gives calendar months."""
    return year(date) * 12 + month(date) - 1


def month_number_to_date(months: Column) -> Column:
    """Convert a :func:`month_number` to the first day of that month."""
    return add_months(make_date(lit(0), lit(1), lit(1)), months)
