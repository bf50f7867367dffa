"""Line-level representation of delivered CSV files: ``file_id``, 1-based ``line_no``, and ``line_text``.

Used by jobs that depend on file structure, file identity or line order. Lines come either from the
files themselves (:func:`read_lines`) or from an archive that stores deliveries line by line. No step
collects a whole file into one task, so heavily skewed file sizes are supported.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    get,
    monotonically_increasing_id,
    regexp_extract,
)

from staylake.functions.text import header_names, is_blank, split_record, unquote
from staylake.operators.joins import lookup_join
from staylake.schemas import CSV_HEADER
from staylake.scratch import materialize
from staylake.session import parallelism
from staylake.sources.csv_files import (
    CsvDialect,
    has_line_break,
    header_positions,
    quote_counts,
    spans_lines,
)

LINES_PER_CHUNK = 100_000


def is_header_line() -> Column:
    """Return a predicate matching the first line of each file. Repeated headers are treated as data."""
    return col("line_no") == 1


def is_data_line() -> Column:
    """Return a predicate matching lines that are neither the header nor blank."""
    return ~is_header_line() & ~is_blank(col("line_text"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all files under ``path`` recursively, using the file path as ``file_id``.

    Spark splits large files into blocks, so a line number is the line's position in its block plus the
    line count of all preceding blocks. Files with multiline records raise ``ValueError``, because their
    lines would be parsed as malformed records; use :func:`~staylake.sources.csv_files.csv_scan` instead.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("reading_order"),
        col("value").alias("line_text"),
    )
    lines_df = materialize(lines_df)
    quote_counts_df = lines_df.groupBy("file_id").agg(*quote_counts(col("line_text")))
    if multiline_file := quote_counts_df.filter(spans_lines("file_id")).first():
        raise ValueError(
            f"{multiline_file.file_id} has line breaks in quoted fields; this job needs a record per line"
        )
    blocks_df = lines_df.groupBy("file_id", "block").agg(
        count("*").alias("size"), F.max("reading_order").alias("last_read")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_id").orderBy("block"))
    offsets_df = blocks_df.select(
        "file_id", "block", (last_line_no - col("last_read")).alias("shift")
    )
    return lookup_join(lines_df, materialize(offsets_df), ["file_id", "block"]).select(
        "file_id", (col("reading_order") + col("shift")).alias("line_no"), "line_text"
    )


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return the raw ``header`` and parsed column ``names`` of each file whose first line is not blank."""
    return lines_df.filter(is_header_line() & ~is_blank(col("line_text"))).select(
        "file_id",
        col("line_text").alias("header"),
        header_names(col("line_text")).alias("names"),
    )


def parse_fields_by_header(
    lines_df: DataFrame, columns: Mapping[str, str] = CSV_HEADER
) -> DataFrame:
    """Parse data lines into string columns using each file's own header, keeping ``file_id`` and ``line_no``."""
    positions_df = extract_headers(lines_df).select(
        "file_id", header_positions(col("names"), columns).alias("positions")
    )
    records_df = lookup_join(
        lines_df.filter(is_data_line()), materialize(positions_df), ["file_id"], "left"
    )
    fields_df = records_df.withColumn("fields", split_record(col("line_text"))).select(
        "file_id",
        "line_no",
        *[
            get("fields", col("positions")[i]).alias(name)
            for i, name in enumerate(columns)
        ],
    )
    return fields_df.withColumns({name: unquote(col(name)) for name in columns})


def restore_files(
    lines_df: DataFrame, output_dir: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> CsvDialect:
    """Write archived deliveries back to CSV files under ``output_dir/file_id=<id>/``.

    Large deliveries are split into chunks that each start with the header. Returns the dialect
    needed to read the files.
    """
    chunked_df = lines_df.withColumn(
        "piece", floor((col("line_no") - 1) / lines_per_chunk)
    )
    headerless_chunks_df = (
        chunked_df.filter(col("line_no") > lines_per_chunk)
        .select("file_id", "piece")
        .distinct()
    )
    extra_headers_df = headerless_chunks_df.join(
        lines_df.filter(is_header_line()), "file_id"
    )
    observation = Observation()
    (
        chunked_df.unionByName(extra_headers_df)
        .repartition(parallelism(lines_df.sparkSession), "file_id", "piece")
        .observe(
            observation, count_if(has_line_break(col("line_text"))).alias("broken")
        )
        .sortWithinPartitions("file_id", "piece", "line_no")
        .select("file_id", "piece", "line_text")
        .write.mode("append")
        .partitionBy("file_id", "piece")
        .text(output_dir)
    )
    return CsvDialect(single_line=not observation.get["broken"])


def parse_restored_file_id(source_file: Column | str) -> Column:
    """Extract the original ``file_id`` from the path of a file written by :func:`restore_files`."""
    return regexp_extract(
        source_file, r"/file_id=(-?[0-9]+)/piece=[^/]+/[^/]+\z", 1
    ).cast("bigint")
