"""Nightly price statistics: quantiles per place and a monthly price index."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    count,
    exp,
    from_json,
    get,
    inline,
    lit,
    log,
    percentile_approx,
    struct,
    zeroifnull,
)

from staylake.functions.dates import month_number_to_date, month_number
from staylake.functions.money import is_finite
from staylake.operators.bookings import filter_not_null
from staylake.scratch import ScratchDir

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HOTEL_KEY = ["hotel_name", "place"]


def filter_valid_prices(bookings: DataFrame) -> DataFrame:
    """Return bookings with a finite, positive price."""
    return bookings.filter(is_finite(col("price")) & (col("price") > 0))


def compute_price_quantiles(bookings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate the median and upper price quantiles per place, with a rank error of at most ``1 / accuracy``."""
    approx_quantiles = percentile_approx("price", list(QUANTILES.values()), accuracy)
    return (
        bookings.filter(is_finite(col("price")))
        .groupBy("place")
        .agg(
            count("*").alias("row_count"),
            *[approx_quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def price_index(bookings: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Compute a monthly price index that controls for shifts in the mix of hotels booked.

    Log price is decomposed into fixed effects for the property (a hotel in a place) and the month,
    estimating each in turn from the other's residuals. Bookings are pre-aggregated once to one row
    per property with its monthly sums. Each iteration reads only these rows, and shuffles or passes
    to the next iteration only one value per calendar month.
    """
    properties, metrics = ScratchDir(bookings.sparkSession).keep_measured(
        filter_not_null(filter_valid_prices(bookings), *HOTEL_KEY, "booking_date")
        .groupBy(*HOTEL_KEY, month_number("booking_date").alias("month"))
        .agg(count("*").alias("rows"), F.sum(log("price")).alias("log_sum"))
        .groupBy(HOTEL_KEY)
        .agg(
            collect_list(struct("month", "rows", "log_sum")).alias("months"),
            F.sum("rows").alias("all_rows"),
        )
        .drop(*HOTEL_KEY),
        first_month=zeroifnull(F.min(array_min("months.month"))),
    )
    first_month = metrics["first_month"]

    def update_month_effects(month_effects: dict[int, float]) -> DataFrame:
        month_range = range(first_month, max(month_effects, default=0) + 1)
        effects_json = json.dumps([month_effects.get(month) for month in month_range])
        effects = from_json(lit(effects_json), "array<double>")

        def add_residual(acc: Column, month_stats: Column) -> Column:
            month_effect = zeroifnull(get(effects, month_stats["month"] - first_month))
            return acc + month_stats["log_sum"] - month_stats["rows"] * month_effect

        property_effect = aggregate("months", lit(0.0), add_residual) / col("all_rows")
        residual_sum = F.sum(col("log_sum") - col("rows") * col("property_effect"))
        return (
            properties.withColumn("property_effect", property_effect)
            .select("property_effect", inline("months"))
            .groupBy("month")
            .agg(
                F.sum("rows").alias("row_count"),
                (residual_sum / F.sum("rows")).alias("effect"),
            )
        )

    effects_df = update_month_effects({})
    for _ in range(num_iterations - 1):
        effects_df = update_month_effects(
            {row.month: row.effect for row in effects_df.collect()}
        )
    return effects_df.select(
        month_number_to_date(col("month")).alias("month_start"),
        "row_count",
        (100 * exp("effect")).alias("price_index"),
    )
