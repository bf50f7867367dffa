"""Monetary amounts, stored as 32-bit floats and summed as doubles or, for exact totals, as integer cents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    format_string,
    lit,
    raise_error,
    signum,
    when,
)

# Amounts below this magnitude fit in a 64-bit integer when converted to cents.
_CENTS_LIMIT = 9e16


def is_finite(amount: Column) -> Column:
    """Check whether an amount is finite. Also false for NaN, which Spark orders above infinity."""
    return F.abs(amount) < float("inf")


def fits_in_cents(amount: Column) -> Column:
    """Check whether an amount is finite and can be converted to cents without overflow."""
    return F.abs(amount) < _CENTS_LIMIT


def cents(amount: Column) -> Column:
    """Convert a 32-bit amount to integer cents, rounding half away from zero. Null if not finite.

    Multiplying such an amount by 100 is exact in double precision, so adding 0.5 and truncating is
    exact too. An amount that would overflow fails the job with an error that includes the value.
    """
    scaled = amount.cast("double") * 100
    error_message = format_string(
        "the amount %s is too large to count in cents; correct its booking", amount
    )
    rounded = (scaled + signum(scaled) * 0.5).cast("bigint")
    return when(fits_in_cents(amount), rounded).when(
        is_finite(amount), raise_error(error_message)
    )


def sum_or_zero(amount: Column) -> Column:
    """Sum amounts in double precision, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0.0))


def format_amount(amount: Column) -> Column:
    """Format an amount in fixed-point notation with two decimal places. Null if not finite."""
    decimal_amount = cents(amount).cast("decimal(19,0)") * expr("0.01BD")
    overflow_fallback = format_string("%.2f", amount.cast("double"))
    return when(fits_in_cents(amount), decimal_amount.cast("string")).when(
        is_finite(amount), overflow_fallback
    )
