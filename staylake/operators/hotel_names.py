"""Cluster spelling variants of hotel names by fuzzy matching, without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    md5,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from staylake.functions.dates import month_start
from staylake.functions.money import sum_or_zero
from staylake.functions.text import plain_form
from staylake.operators.bookings import filter_not_null
from staylake.operators.graphs import connected_components
from staylake.operators.joins import lookup_join
from staylake.scratch import ScratchDir, materialize
from staylake.session import parallelism

# Shorter names are too likely to be within one edit of a different hotel's name.
MIN_TYPO_LENGTH = 8

_SIGNATURE_COLUMNS = ["signature_0", "signature_1"]


def cluster_hotel_names(
    bookings: DataFrame, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Return the canonical (most booked) name and cluster size for each place and hotel name.

    Two names in a place match if their normalized forms are equal, or are at least ``min_length``
    characters long with an edit distance of one. Clusters are the connected components of these matches.
    """
    return _build_weighted_clusters(bookings, lit(1), min_length)


def revenue_by_canonical_name(
    bookings: DataFrame, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Aggregate row count and revenue by place, month and canonical name (see :func:`cluster_hotel_names`).

    ``misspelt_total`` is the revenue that an exact-name report would attribute to other spellings.
    """
    monthly_totals = materialize(
        filter_not_null(bookings, "place", "hotel_name")
        .groupBy(
            "place", "hotel_name", month_start("booking_date").alias("month_start")
        )
        .agg(count("*").alias("row_count"), F.sum("total").alias("total"))
    )
    clusters = materialize(
        _build_weighted_clusters(monthly_totals, col("row_count"), min_length)
    )
    is_misspelt = col("hotel_name") != col("canonical_name")
    return (
        lookup_join(monthly_totals, clusters, ["place", "hotel_name"])
        .groupBy("place", "canonical_name", "month_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("total").alias("total"),
            sum_or_zero(when(is_misspelt, col("total"))).alias("misspelt_total"),
        )
    )


def _build_weighted_clusters(
    df: DataFrame, bookings_per_row: Column, min_length: int
) -> DataFrame:
    scratch = ScratchDir(df.sparkSession)
    names = scratch.keep(
        filter_not_null(df, "place", "hotel_name")
        .groupBy("place", "hotel_name")
        .agg(F.sum(bookings_per_row).alias("bookings"))
        .withColumn("form", plain_form("hotel_name"))
        .withColumn("form_id", md5(concat_ws(":", length("place"), "place", "form")))
    )
    normalized_names = names.filter(length("form") >= min_length).select(
        "form_id", "place", "form"
    )
    components = connected_components(
        find_single_edit_edges(normalized_names, scratch)
    ).toDF("form_id", "component")
    members = scratch.keep(
        lookup_join(names, components, ["form_id"], "left").select(
            "place",
            "hotel_name",
            "bookings",
            coalesce("component", "form_id").alias("cluster"),
        )
    )
    clusters = members.groupBy("cluster").agg(
        F.min(struct(-col("bookings"), "hotel_name"))["hotel_name"].alias(
            "canonical_name"
        ),
        count("*").alias("cluster_size"),
    )
    return lookup_join(members, scratch.keep(clusters), ["cluster"]).select(
        "place", "hotel_name", "canonical_name", "cluster_size"
    )


def find_single_edit_edges(
    normalized_names: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return ``form_id`` edges ``a, b`` with the same connectivity as linking all names one edit apart.

    Names that match after deleting the same position differ by a substitution; each is linked only
    to the smallest ID in its group. A name that equals another with one character deleted differs
    from it by an insertion. This yields at most two edges per character.
    """
    signatures = scratch.keep(_deletion_signatures(normalized_names))
    deletions = signatures.filter(col("gap").isNotNull())
    originals = signatures.filter(col("gap").isNull()).select(
        *_SIGNATURE_COLUMNS, col("form_id").alias("b")
    )
    groups = (
        deletions.groupBy(*_SIGNATURE_COLUMNS, "gap")
        .agg(F.min("form_id").alias("b"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    substitutions = deletions.join(scratch.keep(groups), [*_SIGNATURE_COLUMNS, "gap"])
    insertions = deletions.join(originals, _SIGNATURE_COLUMNS)
    edge_cols = [col("form_id").alias("a"), "b"]
    return substitutions.select(edge_cols).union(insertions.select(edge_cols))


def _deletion_signatures(normalized_names: DataFrame) -> DataFrame:
    """Return 128-bit hashes of each name with the character at ``gap`` deleted, or intact for a null gap.

    A string's hash is the XOR of one hash per character and position. Deleting a character shifts
    the following ones left by one, so every signature can be derived from cumulative XORs. The
    cost is linear in the name's length, even for names with thousands of characters.
    """
    chars_with_sentinel = array_append(split("form", ""), lit(None).cast("string"))
    # Set the partition count explicitly, or Spark would size partitions for the rows before the explode.
    chars = (
        normalized_names.repartition(
            parallelism(normalized_names.sparkSession), "form_id"
        )
        .distinct()
        .withColumn("place", md5("place"))
        .select(
            "form_id",
            "place",
            posexplode(chars_with_sentinel).alias("position", "letter"),
        )
    )
    position = col("position")
    is_char = col("letter").isNotNull()
    name_window = Window.partitionBy("form_id").orderBy("position")

    def cumulative_xor(hashes: Column, frame_end: int) -> Column:
        frame = name_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return zeroifnull(bit_xor(when(is_char, hashes)).over(frame))

    def build_signature(name: str) -> Column:
        unshifted = xxhash64(lit(name), "place", "letter", position)
        shifted = xxhash64(lit(name), "place", "letter", position - 1)
        suffix = cumulative_xor(shifted, Window.unboundedFollowing).bitwiseXOR(
            cumulative_xor(shifted, Window.currentRow)
        )
        return cumulative_xor(unshifted, -1).bitwiseXOR(suffix).alias(name)

    deleted_position = when(is_char, position).alias("gap")
    return chars.select(
        "form_id", deleted_position, *map(build_signature, _SIGNATURE_COLUMNS)
    )
