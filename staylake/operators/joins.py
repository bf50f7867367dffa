"""Skew-tolerant lookup joins against tables of any size, and null-safe joins between aggregates."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from staylake import jvm
from staylake.names import unique_column_name
from staylake.scratch import ScratchDir
from staylake.session import parallelism

# Enough to cover every key that accounts for more than about 0.1% of the rows.
MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10

# If a table is too large to broadcast in full, broadcast one key per this many bytes of the threshold.
_BYTES_PER_COMMON_KEY = 64
_COMMON_KEY_SAMPLE_FRACTION = 0.05

# Maximum uncompressed size of a broadcast table, as a multiple of the session's broadcast threshold.
_MAX_EXPANSION_RATIO = 4
_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    distributed_like: DataFrame | None = None,
) -> DataFrame:
    """Join an arbitrarily skewed ``df`` to a materialized ``lookup_df`` with few rows per key.

    A lookup table within the session's broadcast threshold is broadcast. Otherwise, hot keys are
    salted and their lookup rows are replicated for each salt. Spark's built-in skew handling is
    not enough here: it relies on compressed sizes, and a billion copies of one booking compress
    to very little.

    Hot keys are estimated in one pass over the key columns of ``df``, or of ``distributed_like``
    if that is cheaper to read. The estimate does not affect the result.
    """
    if fits_broadcast(lookup_df):
        return _join(df, broadcast(lookup_df), join_keys, how, nulls_match)
    key_hash = _digest(lookup_df, join_keys)
    is_hot = _is_hot_key(df if distributed_like is None else distributed_like, key_hash)
    salt_col = unique_column_name(df, "_salt", lookup_df)
    num_salts = parallelism(df.sparkSession)
    # Salt by partition ID: it spreads identical rows and is stable across task retries.
    salted_df = df.withColumn(
        salt_col, when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    replicated_df = lookup_df.withColumn(salt_col, explode(salt_values)).hint("merge")
    return _join(
        salted_df, replicated_df, [*join_keys, salt_col], how, nulls_match
    ).drop(salt_col)


def split_by_key_frequency(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], scratch: ScratchDir
) -> list[tuple[DataFrame, DataFrame]]:
    """Split a materialized ``df`` into one or two parts, each paired with the lookup rows to join it to.

    If ``lookup_df`` is too large to broadcast, rows with the most common keys get a broadcastable subset,
    so only the rest need a shuffle. The keys are chosen by sampling, which does not affect the join result.
    """
    max_keys = jvm.broadcast_limit(df.sparkSession) // _BYTES_PER_COMMON_KEY
    if max_keys < 1 or fits_broadcast(lookup_df):
        return [(df, lookup_df)]
    key_hash = _digest(lookup_df, join_keys)
    hash_col = unique_column_name(df, "_digest", lookup_df)
    key_counts = (
        df.select(key_hash.alias(hash_col))
        .sample(_COMMON_KEY_SAMPLE_FRACTION, 0)
        .groupBy(hash_col)
        .count()
    )
    top_keys = broadcast(
        scratch.keep(key_counts.orderBy(desc("count")).limit(max_keys).select(hash_col))
    )
    is_top_key = key_hash == col(hash_col)
    subset_df = scratch.keep(lookup_df.join(top_keys, is_top_key, "left_semi"))
    if not fits_broadcast(subset_df):
        return [(df, lookup_df)]
    return [
        (df.join(top_keys, is_top_key, "left_semi"), subset_df),
        (df.join(top_keys, is_top_key, "left_anti"), lookup_df),
    ]


def semi_join_codes(
    df: DataFrame, codes: DataFrame, skewed_subset: DataFrame | None = None
) -> DataFrame:
    """Semi-join ``df`` to ``codes``, a materialized single column of distinct integers.

    If only part of ``df`` can contain hot keys, pass it as ``skewed_subset`` to save a scan of the rest.
    """
    in_range = code_range_predicate(codes)
    sample_source = (df if skewed_subset is None else skewed_subset).filter(in_range)
    return lookup_join(
        df.filter(in_range),
        codes,
        codes.columns,
        "left_semi",
        distributed_like=sample_source,
    )


def code_range_predicate(codes: DataFrame) -> Column:
    """Build a range predicate covering all materialized ``codes``, so scans can skip irrelevant files.

    Codes tend to increase over time, so those in one batch are close together. Each digit count
    gets its own range, which keeps a few outliers from widening the filter to the whole table.
    """
    [code] = map(col, codes.columns)
    ranges = (
        codes.groupBy(length(code.cast("string")))
        .agg(F.min(code), F.max(code))
        .collect()
    )
    return reduce(or_, [code.between(low, high) for _, low, high in ranges], lit(False))


def prefilter_by_keys(
    df: DataFrame, batch: DataFrame, join_keys: Sequence[str], batch_size: int
) -> DataFrame:
    """Filter ``df`` to a superset of the rows whose key occurs in ``batch``, which has ``batch_size`` rows.

    This shrinks a large table before a shuffle by broadcasting hashes of the batch's keys. If the batch
    is too large for that, ``df`` is returned unchanged. Rows with equal keys are kept or dropped together.
    """
    if not can_prefilter(df.sparkSession, batch_size):
        return df
    key_hash = xxhash64(*join_keys)
    batch_hashes = broadcast(batch.select(key_hash.alias("_digest")))
    return df.join(batch_hashes, key_hash == col("_digest"), "left_semi")


def can_prefilter(spark: SparkSession, batch_size: int) -> bool:
    """Return whether ``batch_size`` key hashes fit within the session's broadcast threshold."""
    return batch_size * _FIELD_BYTES <= jvm.broadcast_limit(spark)


def distinct_except(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing_df``.

    Unlike ``subtract``, this needs a single shuffle, with map-side deduplication before it.
    """
    flagged_df = df.withColumn("_known", lit(False)).union(
        existing_df.select(*df.columns, lit(True))
    )
    deduplicated_df = flagged_df.groupBy(df.columns).agg(
        bool_or("_known").alias("_known")
    )
    return deduplicated_df.filter(~col("_known")).drop("_known")


def left_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Left-join two aggregates on ``join_keys`` using null-safe equality."""
    return _join(left, right, join_keys, "left", nulls_match=True)


def anti_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, using null-safe equality."""
    return _join(
        left, right.select(*join_keys), join_keys, "left_anti", nulls_match=True
    )


def except_by_key(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Remove one row from ``left`` for each row of ``right`` with the same key. Keys should be nearly unique."""
    right_counts = right.groupBy(*join_keys).agg(count("*").alias("_taken"))
    row_number = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy(left.columns)
    )
    numbered_df = left_join(
        left.withColumn("_nth", row_number), right_counts, join_keys
    )
    return numbered_df.filter(col("_nth") > zeroifnull("_taken")).select(left.columns)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast.

    Its files must fit within ``spark.sql.autoBroadcastJoinThreshold``. Repetitive text can compress
    1000x, so the in-memory size is also checked if there are string, binary or nested columns.
    """
    threshold = jvm.broadcast_limit(df.sparkSession)
    if jvm.estimate_size_bytes(df) > threshold:
        return False
    field_sizes = [
        zeroifnull(octet_length(col(field.name).cast("string")))
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    ]
    if not field_sizes:
        return True
    row_bytes = sum(
        field_sizes,
        lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast("bigint"),
    )
    [uncompressed_bytes] = df.agg(zeroifnull(F.sum(row_bytes))).first()
    return uncompressed_bytes <= _MAX_EXPANSION_RATIO * threshold


def _join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    right_aliases = {
        column: unique_column_name(left, f"_other_{column}", right)
        for column in join_keys
    }
    key_pairs = [(col(column), col(alias)) for column, alias in right_aliases.items()]
    conditions = [
        lhs.eqNullSafe(rhs) if nulls_match else lhs == rhs for lhs, rhs in key_pairs
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _digest(lookup_df: DataFrame, join_keys: Sequence[str]) -> Column:
    # Cast first: equal numbers of different types hash differently, and both sides must agree on the hot keys.
    return xxhash64(
        *(
            col(column).try_cast(lookup_df.schema[column].dataType)
            for column in join_keys
        )
    )


def _is_hot_key(df: DataFrame, key_hash: Column) -> Column:
    key_counts = (
        df.select(key_hash.alias("digest"))
        .sample(_SAMPLE_FRACTION, 0)
        .groupBy("digest")
        .count()
    )
    hot_keys = key_counts.filter(col("count") >= _MIN_SAMPLED_ROWS).orderBy(
        desc("count")
    )
    return key_hash.isin([row.digest for row in hot_keys.take(MAX_HOT_KEYS)])
