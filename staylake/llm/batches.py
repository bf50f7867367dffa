"""Helpers for running vectorized code over Arrow batches in size-bounded slices."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from staylake.llm.expressions import with_struct_fields
from staylake.session import settings

# Small enough that the intermediate arrays for one slice of text fit in the CPU cache.
SLICE_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 64


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a string or list array, each within ``limit`` excluding its last value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = (
        length_fn(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    for start, end in pairwise(
        run_offsets((np.cumsum(sizes) - sizes) // limit).tolist()
    ):
        yield slice(start, end)


def with_arrow_columns(
    df: DataFrame, schema: str, compute: Callable[..., Sequence], *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` by applying ``compute`` to slices of ``inputs`` in an Arrow UDF.

    Only ``inputs`` are sent to the Python workers. The first input determines the slice size.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def cast_to_field(values, field: pa.Field) -> pa.Array:
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0]):
                outputs = compute(*(column[row_slice] for column in columns))
                yield pa.StructArray.from_arrays(
                    list(map(cast_to_field, outputs, fields)), fields=fields
                )

    return with_struct_fields(df, arrow_udf(process_batches, return_type)(*inputs))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column ``key``. ``batches`` must be sorted by that column."""
    pending, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(run_offsets(keys).tolist()):
            if pending and keys[start] != current_key:
                yield pa.concat_batches(pending)
                pending = []
            current_key = keys[start]
            pending.append(batch[start:end])
    if pending:
        yield pa.concat_batches(pending)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` with cloudpickle so its class definition is included. The caller must limit its size."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes a query's shuffle files as soon as its result is stored."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``values``, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of ``starts`` and ``counts``."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` in each segment delimited by ``bounds``."""
    return np.diff(counts_to_offsets(values)[bounds])


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the offsets in ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def strings_to_buffer(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and their offsets. ``strings`` must not contain nulls."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes() if data else b"", bounds - bounds[
        0
    ]


def buffer_to_strings(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from UTF-8 ``data`` and the offsets in ``bounds``."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))
