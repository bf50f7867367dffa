"""Reporting star schema: booking facts that reference hotel and guest dimensions by stable surrogate keys."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, row_number, xxhash64, zeroifnull

from staylake import files
from staylake.operators.joins import (
    distinct_except,
    lookup_join,
    split_by_key_frequency,
)
from staylake.schemas import BOOKING_COLUMNS
from staylake.scratch import ScratchDir
from staylake.session import parallelism
from staylake.tables import FolderTable, Table
from staylake.tables.partitions import (
    build_partition_filter,
    collect_key_set,
    parse_key_set,
)


class Dimension:
    """A dimension table with one row per natural key, including nulls, and a positive surrogate ``key``."""

    def __init__(self, table: Table, key: str, natural_key: Sequence[str]):
        self.table = table
        self.key = key
        self.identity = list(natural_key)

    def extend(
        self,
        df: DataFrame,
        enrich: Callable[[DataFrame], DataFrame] = lambda new_df: new_df,
    ) -> None:
        """Append new members from ``df`` with keys above the current maximum. ``enrich`` adds their attributes."""
        members_df = df.select(self.identity)
        if not self.table.exists():
            self.table.append(enrich(self._numbered(members_df.distinct(), after=0)))
            return
        existing_df = self.table.read()
        with ScratchDir(self.table.spark) as scratch:
            new_df, new_count = scratch.keep_counted(
                distinct_except(members_df, existing_df)
            )
            if new_count:
                [max_key] = existing_df.agg(zeroifnull(F.max(self.key))).first()
                self.table.append(enrich(self._numbered(new_df, after=max_key)))

    def keys(self) -> DataFrame:
        """Return the surrogate key and natural key of each member."""
        return self.table.read().select(self.key, *self.identity)

    def with_key(
        self,
        df: DataFrame,
        lookup_df: DataFrame | None = None,
        distributed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Replace the natural key in ``df`` with the surrogate key from ``lookup_df`` (default: all :meth:`keys`)."""
        keys_df = self.keys() if lookup_df is None else lookup_df
        keyed_df = lookup_join(
            df,
            keys_df,
            self.identity,
            nulls_match=True,
            distributed_like=distributed_like,
        )
        return keyed_df.drop(*self.identity)

    def with_member(
        self,
        facts_df: DataFrame,
        lookup_df: DataFrame | None = None,
        distributed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``facts_df`` on the surrogate key to the members in ``lookup_df`` (default: the full dimension)."""
        members_df = self.table.read() if lookup_df is None else lookup_df
        return lookup_join(
            facts_df, members_df, [self.key], distributed_like=distributed_like
        )

    def _numbered(self, members_df: DataFrame, after: int) -> DataFrame:
        # Number the hash buckets in parallel and interleave their keys, which leaves only small gaps.
        num_buckets = parallelism(self.table.spark)
        bucket = pmod(xxhash64(*self.identity), num_buckets)
        row_index = (
            row_number()
            .over(Window.partitionBy(bucket).orderBy(self.identity))
            .cast("bigint")
            - 1
        )
        return members_df.select(
            (after + 1 + row_index * num_buckets + bucket).alias(self.key),
            *self.identity
        )


class StarSchema:
    """The append-only ``hotels``, ``guests`` and ``facts`` tables under ``root``.

    Facts for the most frequently booked hotels are joined without a shuffle, regardless of dimension size.
    The guest join runs while the facts carry the hotel's surrogate key instead of its much wider string columns.
    """

    def __init__(self, spark: SparkSession, root: str):
        hotels_table, guests_table = (
            FolderTable(spark, files.join(root, name), None)
            for name in ("hotels", "guests")
        )
        self.hotels = Dimension(hotels_table, "hotel_key", ["hotel_name", "place"])
        self.guests = Dimension(guests_table, "guest_key", ["user_code"])
        self.facts = FolderTable(spark, files.join(root, "facts"))

    def extend(self, bookings_df: DataFrame, places_df: DataFrame) -> int:
        """Append complete loads and return the number of new fact rows.

        Facts retain their ``load_no``, so reprocessing a load appends only the rows that a failed run missed.
        Dimensions are written before facts to preserve referential integrity.
        """
        areas_df = places_df.select("place", "area_name")
        self.hotels.extend(
            bookings_df, lambda new_df: lookup_join(new_df, areas_df, ["place"], "left")
        )
        self.guests.extend(bookings_df)
        source_df = bookings_df.select(*BOOKING_COLUMNS, "load_no")
        with ScratchDir(self.facts.spark) as scratch:
            splits = split_by_key_frequency(
                source_df, self.hotels.keys(), self.hotels.identity, scratch
            )
            keyed_df = reduce(
                DataFrame.union,
                [
                    self.hotels.with_key(split_df, keys_df)
                    for split_df, keys_df in splits
                ],
            )
            return self._append_new(
                self.guests.with_key(keyed_df, distributed_like=bookings_df),
                bookings_df,
            )

    def read(self) -> DataFrame:
        """Return the facts joined to their hotel and guest dimensions."""
        scratch = ScratchDir(self.facts.spark)
        splits = split_by_key_frequency(
            self.facts.read(), self.hotels.table.read(), [self.hotels.key], scratch
        )
        enriched_dfs = [
            self.hotels.with_member(
                self.guests.with_member(split_df), hotels_df, distributed_like=split_df
            )
            for split_df, hotels_df in splits
        ]
        facts_df = reduce(DataFrame.union, enriched_dfs)
        return facts_df.select(
            self.hotels.key, self.guests.key, *BOOKING_COLUMNS, "area_name"
        )

    def _append_new(self, facts_df: DataFrame, bookings_df: DataFrame) -> int:
        if self.facts.exists():
            day_keys, load_numbers = map(
                parse_key_set,
                bookings_df.agg(
                    collect_key_set("day_key"), collect_key_set("load_no")
                ).first(),
            )
            existing_df = self.facts.read_partitions(day_keys).filter(
                build_partition_filter("load_no", load_numbers)
            )
            if not existing_df.isEmpty():
                return self._append_missing(
                    facts_df.exceptAll(existing_df.select(facts_df.columns))
                )
        return self.facts.append(facts_df).rows

    def _append_missing(self, missing_df: DataFrame) -> int:
        with ScratchDir(self.facts.spark) as scratch:
            materialized_df, row_count = scratch.keep_counted(missing_df)
            return self.facts.append(materialized_df).rows if row_count else 0
