"""Pre-aggregated summary tables that serve queries without rescanning the bookings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staylake.functions.dates import month_key
from staylake.operators.joins import left_join
from staylake.operators.sketches import SKETCH_KEY, guest_sketches, merge_guest_sketches
from staylake.scratch import ScratchDir
from staylake.tables import Table
from staylake.tables.partitions import get_partition_values


def extend_guest_sketches(table: Table, loads_df: DataFrame) -> None:
    """Merge complete loads into a table with one sketch per place and day, partitioned by ``month_key``.

    Each sketch stores its latest ``load_no`` as a high-water mark, so reprocessing a load is idempotent.
    """
    sketches_df = guest_sketches(loads_df).withColumn(
        "month_key", month_key("booking_date")
    )
    with ScratchDir(table.spark) as scratch:
        if table.exists():
            sketches_df = scratch.keep(sketches_df)
            existing_df = table.read_partitions(
                get_partition_values(sketches_df, "month_key")
            )
            high_water_marks_df = existing_df.select(
                *SKETCH_KEY, col("load_no").alias("covered")
            )
            is_new = col("covered").isNull() | (col("load_no") > col("covered"))
            new_df = (
                left_join(sketches_df, high_water_marks_df, SKETCH_KEY)
                .filter(is_new)
                .drop("covered")
            )
            sketches_df = existing_df.unionByName(new_df)
        table.replace_partitions(
            merge_guest_sketches(sketches_df, *SKETCH_KEY, "month_key")
        )
