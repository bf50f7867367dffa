"""Recommend hotels that a guest has not booked but similar guests have.

Guests are grouped into cohorts (the ``circle`` column) by the hotel they book most in excess of its
overall popularity, and each guest is recommended the most popular hotels in their cohort. There is
no pairwise comparison of guests and no cross join of guests with hotels, so the cost is linear in
the number of distinct guest-hotel pairs in the bookings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from staylake.operators.bookings import filter_not_null
from staylake.operators.joins import lookup_join
from staylake.operators.ranking import with_row_number
from staylake.scratch import ScratchDir
from staylake.session import parallelism

# Lift (actual over expected bookings) at which a guest's bookings of a hotel indicate a preference.
SURPRISE = 4

# The cohort of all guests, used as a fallback when a guest's own cohort has too few hotels.
_GLOBAL_COHORT = 0
_TIE_BLOCKS = 64
_RANKS_PER_BLOCK = 1000


def recommend(bookings: DataFrame, top_k: int = 5) -> DataFrame:
    """Return ``top_k`` hotels per guest that they have not booked, or fewer if not enough exist."""
    scratch = ScratchDir(bookings.sparkSession)
    interactions, stats = scratch.keep_measured(
        filter_not_null(bookings, "user_code", "hotel_name")
        .groupBy("user_code", "hotel_name")
        .agg(count("*").alias("bookings")),
        bookings=F.sum("bookings"),
    )
    guests = scratch.keep(
        _assign_cohorts(interactions, stats["bookings"] or 1, scratch)
    )
    own_and_global = array("circle", lit(_GLOBAL_COHORT))
    cohort_interactions = lookup_join(interactions, guests, ["user_code"]).withColumn(
        "circle", explode(own_and_global)
    )
    rankings = scratch.keep(_rank_hotels(cohort_interactions))

    # The first (hotels already booked + `top_k`) ranks always contain enough unbooked hotels, so it is
    # safe to stop there. Fall back to the global ranking only if the cohort's ranking is shorter.
    ranking_lengths = scratch.keep(
        rankings.groupBy("circle").agg(F.max("rank").alias("length"))
    )
    max_rank = col("hotels") + top_k
    source_cohorts = when(col("length") >= max_rank, array("circle")).otherwise(
        own_and_global
    )
    # A travel agency may have booked most hotels, so split each guest's ranks into blocks to avoid skew.
    last_in_block = least(col("first_rank") + _RANKS_PER_BLOCK - 1, max_rank)
    candidate_ranks = (
        lookup_join(guests, ranking_lengths, ["circle"])
        .select(
            "user_code",
            "hotels",
            posexplode(source_cohorts).alias("fallback", "circle"),
        )
        .withColumn(
            "first_rank", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_BLOCK)))
        )
        .repartition(parallelism(bookings.sparkSession), "user_code", "first_rank")
        .withColumn("rank", explode(sequence("first_rank", last_in_block)))
    )
    candidates = lookup_join(candidate_ranks, rankings, ["circle", "rank"]).select(
        "user_code",
        "hotel_name",
        (col("fallback") * max_rank + col("rank")).alias("preference"),
    )
    already_booked = interactions.select(
        "user_code", "hotel_name", lit(0).alias("preference")
    )
    position = row_number().over(Window.partitionBy("user_code").orderBy("preference"))
    return (
        candidates.union(already_booked)
        .groupBy("user_code", "hotel_name")
        .agg(F.min("preference").alias("preference"))
        .filter(col("preference") > 0)
        .select("user_code", position.alias("position"), "hotel_name")
        .filter(col("position") <= top_k)
    )


def _assign_cohorts(
    interactions: DataFrame, total_bookings: int, scratch: ScratchDir
) -> DataFrame:
    """Return each guest's cohort (``circle``) and the number of distinct ``hotels`` they have booked."""
    hotel_shares = interactions.groupBy("hotel_name").agg(
        (F.sum("bookings") / total_bookings).alias("share")
    )
    guest_totals = interactions.groupBy("user_code").agg(
        F.sum("bookings").alias("activity")
    )
    excess_bookings = col("bookings") - SURPRISE * col("activity") * col("share")
    cohort_id = xxhash64("hotel_name").alias("circle")
    with_share = lookup_join(interactions, scratch.keep(hotel_shares), ["hotel_name"])
    return (
        lookup_join(
            with_share,
            scratch.keep(guest_totals),
            ["user_code"],
            distributed_like=interactions,
        )
        .groupBy("user_code")
        .agg(
            F.max(struct(excess_bookings, cohort_id))["circle"].alias("circle"),
            count("*").alias("hotels"),
        )
    )


def _rank_hotels(cohort_interactions: DataFrame) -> DataFrame:
    """Rank all hotels within each cohort by number of guests, descending."""
    hotels = cohort_interactions.groupBy("circle", "hotel_name").agg(
        (-count("*")).alias("order")
    )
    # Long-tail hotels tie on a few counts, so salt the ties into blocks that can be sorted independently.
    hotels = hotels.withColumn("tie", pmod(F.hash("hotel_name"), _TIE_BLOCKS))
    ranked = with_row_number(hotels, "circle", ["order", "tie"], "hotel_name", "rank")
    return ranked.select("circle", "rank", "hotel_name")
