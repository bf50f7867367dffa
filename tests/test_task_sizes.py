"""Tests that task sizes stay bounded as input grows and that plans avoid unnecessary sorts and shuffles."""

import re
from collections import Counter
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, day, spark_partition_id

from staylake.jobs.star_schema import StarSchema
from staylake.jobs.upkeep import merge_changes
from staylake.operators.guests import merge_stays_into_trips
from staylake.operators.revenue import compute_nightly_occupancy
from staylake.schemas import BOOKING_COLUMNS
from staylake.session import settings
from staylake.tables.clustering import file_ranges, write_clustered
from tests.extracts import booking, change
from tests.helpers import (
    collect_multiset,
    bookings,
    changes,
    collect_travel_codes,
    make_df,
    get_physical_plan,
    list_stored_files,
)


def generate_bookings(spark, num_rows, **column_exprs):
    """Generate copies of the default booking, overriding columns with SQL expressions over a sequential ``id``."""
    df = spark.range(num_rows).crossJoin(broadcast(bookings(booking())))
    return df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).drop("id")


def test_merge_stays_into_trips_distributes_work_across_tasks(spark):
    trips_df = merge_stays_into_trips(
        generate_bookings(spark, 10_000_000, user_code="id % 4000")
    )
    counts_by_task = collect_multiset(
        trips_df,
        spark_partition_id(),
        "trip_start",
        "trip_end",
        "stays",
        "place_count",
        "total",
    )
    assert {trip[1:] for trip in counts_by_task} == {
        (date(2021, 1, 5), date(2021, 1, 6), 2500, 1, 250_000)
    }
    assert counts_by_task.total() == 4000 and max(counts_by_task.values()) <= 300


def test_nightly_occupancy_explodes_across_tasks_after_last_shuffle(spark):
    occupancy_df = compute_nightly_occupancy(
        generate_bookings(
            spark, 4_000_000, hotel_name="string(id % 4000)", staying_days="3"
        )
    )
    assert (
        "Generate explode"
        in get_physical_plan(occupancy_df).partition("- Exchange ")[0]
    )
    counts_by_task = collect_multiset(
        occupancy_df,
        spark_partition_id(),
        day("night"),
        "rooms",
        "arrivals",
        "earned_cents",
    )
    expected = {
        (5, 1000, 1000, 3_334_000),
        (6, 1000, 0, 3_333_000),
        (7, 1000, 0, 3_333_000),
    }
    assert {night[1:] for night in counts_by_task} == expected
    assert counts_by_task.total() == 12_000 and max(counts_by_task.values()) <= 300


def test_facts_with_hot_hotel_keys_are_shuffled_once_when_dimensions_exceed_broadcast_threshold(
    spark, tmp_path
):
    hotel_name_expr = "CASE WHEN id % 10 = 0 THEN concat('Hotel ', id) WHEN id % 10 > 1 THEN concat('Chain ', id % 50) END"
    bookings_df = generate_bookings(
        spark,
        60_000,
        travel_code="id",
        user_code="nullif(id % 9000, 0)",
        hotel_name=hotel_name_expr,
    )
    star = StarSchema(spark, str(tmp_path))
    places_df = make_df("places", {"place": "Natal (RN)", "area_name": "North"})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "48k"}):
        assert star.extend(bookings_df, places_df) == 60_000
        facts_df = star.read()
        fact_rows = facts_df.collect()
    assert {
        tuple(fact[column] for column in BOOKING_COLUMNS) for fact in fact_rows
    } == set(collect_multiset(bookings_df, *BOOKING_COLUMNS))
    assert len(fact_rows) == 60_000 and {fact.area_name for fact in fact_rows} == {
        "North"
    }

    final_plan = get_physical_plan(facts_df).partition("== Initial Plan ==")[0]
    assert re.search(r"BroadcastHashJoin \[hotel_key", final_plan)
    assert re.search(r"Exchange hashpartitioning\(hotel_key", final_plan)
    assert re.findall(r"Join \[(hotel|guest)_key", final_plan) == ["hotel", "guest"] * 2


def test_merge_limits_files_rewritten_per_task(spark, named):
    table = named("bookings")
    table.append(bookings(*(booking(code, 20210101 + code // 2) for code in range(60))))
    # With a 4 MB open cost per file, Spark's default maxPartitionBytes would pack all 30 files into one task.
    with settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "4m",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        merge_changes(
            table, changes(*(change(code, "delete", code) for code in range(0, 60, 2)))
        )
    files_per_task = Counter(
        re.search(r"rewrite\d+-(\d+)", file.name)[1]
        for file in list_stored_files(table)
    )
    assert files_per_task.total() == 30 and max(files_per_task.values()) <= 4
    assert collect_travel_codes(table.read()) == list(range(1, 60, 2))
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_file_ranges_computes_min_max_without_sorting_input_rows(spark, folder):
    source = folder("source", None)
    clustered = folder("copy", None)
    columns = ["user_code", "hotel_name"]
    source.append(
        generate_bookings(
            spark,
            400,
            user_code="nullif(id % 37, 0)",
            hotel_name="string(nullif(id % 41, 0))",
        )
    )
    write_clustered(source, clustered, *columns, file_count=4)
    ranges_df = file_ranges(clustered, *columns)
    assert "Sort" not in get_physical_plan(ranges_df).rpartition("- Exchange ")[2]

    min_max_exprs = [agg_fn(name) for name in columns for agg_fn in (F.min, F.max)]
    assert collect_multiset(ranges_df) == collect_multiset(
        clustered.read()
        .groupBy("file_no", "_metadata.file_path")
        .agg(count("*"), *min_max_exprs)
    )
    assert ranges_df.columns[:4] == ["file_no", "path", "row_count", "min_user_code"]
