"""Validate, fingerprint and deduplicate delivered files from their lines (see ``sources.csv_lines``)."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    floor,
    lit,
    min_by,
    sha2,
    size,
    struct,
    substring,
    when,
)

from staylake.functions.text import split_record
from staylake.operators.bookings import parse_bookings
from staylake.operators.joins import lookup_join
from staylake.operators.ranking import with_row_number
from staylake.schemas import BOOKING_COLUMNS, CSV_HEADER
from staylake.scratch import ScratchDir, materialize
from staylake.sources.csv_lines import (
    parse_fields_by_header,
    extract_headers,
    is_data_line,
    is_header_line,
)

_LINES_PER_BLOCK = 100_000


def check_delivery_structure(lines: DataFrame) -> DataFrame:
    """Report for each file whether its header is complete and how many lines do not conform to it."""

    def appears_once(name: str) -> Column:
        return size(F.filter("names", lambda field: field == name)) == 1

    headers = extract_headers(lines).select(
        "file_id",
        "header",
        size("names").alias("header_fields"),
        reduce(and_, map(appears_once, CSV_HEADER.values())).alias("header_ok"),
    )
    lines_with_header = lookup_join(
        lines, materialize(headers), ["file_id"], "left"
    ).fillna({"header_fields": 0, "header_ok": False})
    field_count_diff = size(split_record(col("line_text"))) - col("header_fields")
    return (
        lines_with_header.withColumn("surplus", when(is_data_line(), field_count_diff))
        .groupBy("file_id", "header_fields", "header_ok")
        .agg(
            count_if(~is_header_line() & ~is_data_line()).alias("blank_lines"),
            count_if(is_data_line()).alias("data_lines"),
            count_if(col("surplus") < 0).alias("short_lines"),
            count_if(col("surplus") > 0).alias("long_lines"),
            count_if(is_data_line() & (col("line_text") == col("header"))).alias(
                "repeated_headers"
            ),
        )
    )


def fingerprint_files(lines: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each file's ``data_lines`` count and an order-sensitive ``fingerprint`` of its lines."""
    fingerprints, metrics = scratch.keep_measured(
        _xor_line_hashes(lines, col("line_no")), with_gaps=count_if(~col("gapless"))
    )
    if metrics["with_gaps"]:
        lines_with_gaps = lookup_join(
            lines, fingerprints.filter(~col("gapless")), ["file_id"], "left_semi"
        )
        blocks = lines_with_gaps.withColumn(
            "block", floor(col("line_no") / _LINES_PER_BLOCK)
        )
        renumbered = with_row_number(blocks, "file_id", ["block"], "line_no")
        recomputed = _xor_line_hashes(renumbered, col("position"))
        fingerprints = scratch.keep(
            fingerprints.filter("gapless").unionByName(recomputed)
        )
    return fingerprints.drop("gapless")


def _xor_line_hashes(lines: DataFrame, position: Column) -> DataFrame:
    """XOR 180 bits of each line's SHA-256 per file, so that tasks can aggregate in any order."""
    digest = sha2(concat_ws(":", position, "line_text"), 256)
    chunks = [
        conv(substring("digest", 1 + 15 * i, 15), 16, 10).cast("bigint")
        for i in range(3)
    ]
    return (
        lines.withColumn("digest", digest)
        .groupBy("file_id")
        .agg(
            concat_ws("-", *[F.hex(bit_xor(chunk)) for chunk in chunks]).alias(
                "fingerprint"
            ),
            count_if(is_data_line()).alias("data_lines"),
            ((F.min(position) == 1) & (F.max(position) == count("*"))).alias("gapless"),
        )
    )


def build_ledger_entries(new_files: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Mark each fingerprinted file as either loaded or a duplicate of another file.

    The original is the file the ledger records as loaded, or else the one with the smallest ID.
    """
    candidates = new_files.select("fingerprint", "file_id", lit(True).alias("is_new"))
    if ledger is not None:
        loaded_files = ledger.filter(col("duplicate_of").isNull()).withColumn(
            "is_new", lit(False)
        )
        candidates = candidates.unionByName(loaded_files.select(candidates.columns))
    originals = candidates.groupBy("fingerprint").agg(
        F.min(struct("is_new", "file_id"))["file_id"].alias("original")
    )
    is_original = col("original") == col("file_id")
    return new_files.join(originals, "fingerprint").select(
        "file_id",
        when(~is_original, col("original")).alias("duplicate_of"),
        when(is_original, col("data_lines")).otherwise(0).alias("loaded_rows"),
        "fingerprint",
    )


def get_first_booking_per_code(lines: DataFrame) -> DataFrame:
    """Return the first delivered booking for each parseable travel code."""
    parsed_df = parse_bookings(
        parse_fields_by_header(lines), keep=["file_id", "line_no"]
    )
    first_booking = min_by(
        struct(*BOOKING_COLUMNS), struct("file_id", "line_no")
    ).alias("booking")
    # Filter on the aggregated booking, not the grouping key, so Spark does not parse each line again.
    bookings = parsed_df.groupBy("travel_code").agg(first_booking).select("booking.*")
    return bookings.filter(col("travel_code").isNotNull())
