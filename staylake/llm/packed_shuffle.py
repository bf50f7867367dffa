"""Shuffle tiny records in packed binary rows, since one row per record would cost several times more."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylake.llm.batches import run_offsets, iter_slices

PACKED_SCHEMA = "target long, records binary"
FAN_OUT = 4096
_REPACKED_BYTES = 16 * 2**20


@dataclass(frozen=True)
class PackedShuffle:
    """Groups NumPy records by their ``bucket`` field, which must be less than ``buckets``.

    A block of records is split into at most ``fan_out`` rows, since smaller rows would not amortize
    their overhead. Each row therefore starts with a range of buckets, which every further shuffle
    narrows by that factor: by default, one shuffle handles 4096 buckets and two handle 16 million.
    """

    record: np.dtype
    buckets: int
    fan_out: int = FAN_OUT

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack a block of records into ``PACKED_SCHEMA`` rows."""
        return self._pack(records, self._range_sizes()[0])

    def reduce(
        self,
        packed_df: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Group the records by bucket and apply ``func`` to each group."""
        for range_size in self._range_sizes()[1:]:
            partitioned_df = packed_df.hint("rebalance", "target").sortWithinPartitions(
                "target"
            )
            packed_df = partitioned_df.mapInArrow(
                partial(self._repack, range_size), PACKED_SCHEMA
            )
        return packed_df.groupBy("target").applyInArrow(
            lambda rows: pa.table(func(self._unpack(rows["records"]))), schema
        )

    def _range_sizes(self) -> list[int]:
        sizes = [1]
        while sizes[0] * self.fan_out < self.buckets:
            sizes.insert(0, sizes[0] * self.fan_out)
        return sizes

    def _repack(
        self, range_size: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["records"], _REPACKED_BYTES):
                yield self._pack(self._unpack(batch["records"][chunk]), range_size)

    def _pack(self, records: np.ndarray, range_size: int) -> pa.RecordBatch:
        """Pack one row per bucket range, transposed into byte planes so near-constant fields compress well."""
        targets = (records["bucket"] // range_size).astype(
            np.min_scalar_type(self.buckets // range_size)
        )
        order = np.argsort(targets, kind="stable")
        record_bytes = (
            records.take(order).view(np.uint8).reshape(-1, self.record.itemsize)
        )
        targets = targets[order]
        offsets = run_offsets(targets)
        byte_planes = [
            record_bytes[start:end].T.tobytes()
            for start, end in pairwise(offsets.tolist())
        ]
        return pa.record_batch(
            {
                "target": targets[offsets[:-1]].astype(np.int64),
                "records": pa.array(byte_planes, pa.binary()),
            }
        )

    def _unpack(self, rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
        byte_planes = [
            np.frombuffer(row, np.uint8).reshape(self.record.itemsize, -1)
            for row in rows.to_pylist()
        ]
        return np.concatenate(byte_planes, axis=1).T.flatten().view(self.record)
