"""Enrich rows with the time zone, sales area and canonical spelling from the places lookup table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    substring_index,
    when,
)

from staylake.functions.instants import day_bounds, is_iana_zone, to_local_timestamp
from staylake.functions.text import safe_folder_name, normalize_unaccented
from staylake.operators.bookings import filter_not_null
from staylake.operators.joins import lookup_join
from staylake.operators.revenue import compute_partition_totals
from staylake.schemas import SERVED_PLACES

DEFAULT_ZONE = "UTC"
UNROUTED_AREA = "unrouted"


def _join_place_attributes(
    df: DataFrame, places: DataFrame, **defaults: Column
) -> DataFrame:
    joined_df = lookup_join(df, places.select("place", *defaults), ["place"], "left")
    attribute_cols = [
        coalesce(column, default).alias(column) for column, default in defaults.items()
    ]
    return joined_df.select(*df.columns, *attribute_cols)


def with_time_zone(df: DataFrame, places: DataFrame) -> DataFrame:
    """Add the place's ``time_zone``, defaulting to UTC if the place is unknown or has no valid zone."""
    valid_places = places.filter(is_iana_zone(places.sparkSession, col("time_zone")))
    return _join_place_attributes(df, valid_places, time_zone=lit(DEFAULT_ZONE))


def with_area(df: DataFrame, places: DataFrame) -> DataFrame:
    """Add the place's ``area_name`` and its path-safe equivalent, ``area``.

    Defaults to "unrouted" if the place is unknown or has no area.
    """
    areas = places.withColumn("area", safe_folder_name(col("area_name")))
    default_area = lit(UNROUTED_AREA)
    return _join_place_attributes(
        df, areas, area_name=default_area, area=safe_folder_name(default_area)
    )


def count_arrivals_per_local_day(bookings: DataFrame, places: DataFrame) -> DataFrame:
    """Count bookings received per time zone and local date, including each day's start and end times."""
    time_zone = col("time_zone")
    local_date = (
        to_local_timestamp(col("received_at"), time_zone)
        .cast("date")
        .alias("local_date")
    )
    daily_counts = (
        with_time_zone(bookings, places).groupBy(time_zone, local_date).count()
    )
    day_start, next_day_start = day_bounds(col("local_date"), time_zone)
    return daily_counts.select(
        time_zone,
        "local_date",
        day_start.alias("day_start"),
        next_day_start.alias("next_day_start"),
        col("count").alias("row_count"),
    )


def find_unmatched_places(
    bookings: DataFrame, places: DataFrame, served_places: Iterable[str] = SERVED_PLACES
) -> DataFrame:
    """Return each place name missing from ``places``, with its row count, revenue and likely match.

    The likely match is the unique known place that differs only in case, accents, whitespace or a missing
    state. The ``served`` column indicates whether the served-places filter should have kept these rows.
    """
    town = substring_index("place", "(", 1)
    match_lookup = (
        places.select("place", explode(array("place", town)).alias("spelling"))
        .groupBy(normalize_unaccented("spelling").alias("form"))
        .agg(
            when(F.min("place") == F.max("place"), F.min("place")).alias("likely_place")
        )
    )
    is_served = coalesce(col("likely_place").isin(*served_places), lit(False))
    return (
        compute_partition_totals(filter_not_null(bookings, "place"), "place")
        .join(places, "place", "left_anti")
        .join(match_lookup, normalize_unaccented("place") == col("form"), "left")
        .select(
            "place", "likely_place", is_served.alias("served"), "row_count", "total"
        )
    )
