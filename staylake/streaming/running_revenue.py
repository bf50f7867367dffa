"""An incrementally maintained revenue table that supports additions and retractions without rescanning bookings.

Subtracting doubles would accumulate rounding errors and could never retract an infinite total. Each
revenue row therefore stores partial aggregates in ``parts``: one with the exact decimal sum of all amounts
in the normal range, and one with just a row count for each other amount, such as null, infinity or 1e30.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, lit, struct, when

from staylake.functions.dates import month_key
from staylake.operators.joins import anti_join
from staylake.schemas import REVENUE_KEY
from staylake.scratch import ScratchDir
from staylake.tables import CatalogTable
from staylake.tables.base import LOAD_ID
from staylake.tables.partitions import (
    collect_key_set,
    parse_key_set,
    rebalance_by_partition,
)

MONTH_KEY_COLUMN = "month_key"

_EXACT_DECIMAL_TYPE = "decimal(38, 14)"
_NORMAL_MAGNITUDE_RANGE = (1e-3, 1e12)
# Sentinel ``kind`` for amounts in the normal range. Any other amount uses its own value as ``kind``.
_NORMAL_KIND = 0.0
_PARTIAL_AGG_COLUMNS = ["kind", "rows", "exact"]


def with_month_key(df: DataFrame, date_column: str = "booking_date") -> DataFrame:
    """Add the ``month_key`` partition column, derived from ``date_column``."""
    return df.withColumn(MONTH_KEY_COLUMN, month_key(date_column))


def compute_contributions(bookings_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute partial revenue aggregates, grouped by ``extra_keys``, the revenue key and ``kind``."""
    total = col("total").cast("double")
    in_normal_range = F.abs(total).between(*_NORMAL_MAGNITUDE_RANGE)
    return bookings_df.groupBy(
        *extra_keys,
        *REVENUE_KEY,
        when(in_normal_range, _NORMAL_KIND).otherwise(total).alias("kind")
    ).agg(
        count("*").alias("rows"),
        F.sum(
            when(in_normal_range, total).otherwise(0).cast(_EXACT_DECIMAL_TYPE)
        ).alias("exact"),
    )


def negate_contributions(contributions_df: DataFrame) -> DataFrame:
    """Negate the output of :func:`compute_contributions` to produce retractions."""
    return contributions_df.withColumns({"rows": -col("rows"), "exact": -col("exact")})


@dataclass(frozen=True)
class RunningRevenue:
    """Maintains the row count and ``total`` per hotel and date in ``table``, partitioned by ``month_key``."""

    table: CatalogTable
    count_name: str = "row_count"

    def reset(self, contributions_df: DataFrame) -> None:
        """Rebuild the table from the output of :func:`compute_contributions`."""
        partials_df = _merge_partial_aggregates(contributions_df).withColumn(
            LOAD_ID, lit(None).cast("string")
        )
        self.table.overwrite(self._figures(partials_df))

    def add(self, contributions_df: DataFrame, load_id: str) -> None:
        """Merge the output of :func:`compute_contributions` into the table, rewriting only the affected months.

        Revenue rows whose count drops to zero are deleted. Updated rows are tagged with ``load_id``,
        so retrying the load skips them.
        """
        if not self.table.exists():
            self.table.append(
                self._figures(contributions_df.withColumn(LOAD_ID, lit(load_id)))
            )
            return
        with ScratchDir(self.table.spark) as scratch:
            partials_df, metrics = scratch.keep_measured(
                with_month_key(_merge_partial_aggregates(contributions_df)),
                months=collect_key_set(MONTH_KEY_COLUMN),
            )
            partials_df, affected_months = partials_df.drop(
                MONTH_KEY_COLUMN
            ).withColumn(LOAD_ID, lit(load_id)), parse_key_set(metrics["months"])
            if affected_months:
                self.table.sync_partitions()
                existing_df = self.table.read_partitions(affected_months)
                is_applied = col(LOAD_ID) == load_id
                existing_partials_df = existing_df.select(
                    *REVENUE_KEY,
                    inline("parts"),
                    when(is_applied, load_id).alias(LOAD_ID)
                )
                combined_df = anti_join(
                    partials_df, existing_df.filter(is_applied), REVENUE_KEY
                ).unionByName(existing_partials_df)
                self.table.rewrite_partitions(
                    affected_months,
                    rebalance_by_partition(
                        self._figures(combined_df), MONTH_KEY_COLUMN
                    ),
                    "ADD",
                )

    def _figures(self, partials_df: DataFrame) -> DataFrame:
        kind, row_count = col("kind"), col("rows")
        amount = when(kind == _NORMAL_KIND, col("exact").cast("double")).otherwise(
            kind * row_count
        )
        load_id_agg = F.max(LOAD_ID).alias(LOAD_ID)
        non_empty_df = _merge_partial_aggregates(
            partials_df.repartition(*REVENUE_KEY), load_id_agg
        ).filter(row_count > 0)
        sum_aggs = [
            F.sum(row_count).alias(self.count_name),
            F.sum(amount).alias("total"),
        ]
        return with_month_key(
            non_empty_df.groupBy(REVENUE_KEY).agg(
                *sum_aggs,
                collect_list(struct(_PARTIAL_AGG_COLUMNS)).alias("parts"),
                load_id_agg
            )
        )


def _merge_partial_aggregates(partials_df: DataFrame, *extra_aggs) -> DataFrame:
    sum_aggs = [F.sum(name).alias(name) for name in ("rows", "exact")]
    return partials_df.groupBy(*REVENUE_KEY, "kind").agg(*sum_aggs, *extra_aggs)
