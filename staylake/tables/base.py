"""Base class shared by path-based tables and catalog tables."""

import re
import secrets
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructField, StructType

from staylake import files, jvm
from staylake.operators.joins import except_by_key
from staylake.schemas import ARRIVAL_COLUMNS
from staylake.scratch import ScratchDir
from staylake.session import settings
from staylake.tables.history import History
from staylake.tables.manifest import write_manifest
from staylake.tables.partitions import (
    PARQUET,
    PartitionValue,
    build_partition_filter,
    collect_key_set,
    parse_key_set,
    rebalance_by_partition,
)

LOAD_ID = "load_id"

DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}
STATIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "static"}

# To rebalance or write, a task sorts all its rows by partition, which takes about ten times their on-disk size.
SORTED_FILE_BYTES_PER_TASK = 16 * 2**20


@dataclass(frozen=True)
class WriteResult:
    """The row count, partition values and schema of a single write."""

    rows: int
    keys: set[PartitionValue]
    schema: StructType


class Table(ABC):
    """A file-based table, partitioned by ``partition_column`` unless that is ``None``.

    Rows are rebalanced by partition before a write, so a load produces a few files per day rather
    than one per task per day; Spark splits any day that is too large for one task. Pass
    ``regroup=False`` to skip that shuffle when each task already holds only a few partitions,
    for example when the rows are read directly from a partitioned table.
    """

    location: str
    file_format: str = PARQUET

    def __init__(self, spark: SparkSession, address: str, partition_column: str | None):
        self.spark = spark
        self.address = address
        self.partition_column = partition_column
        self._history: History | None = None
        self._attempts: dict[str, files.RollingFileWriter] = {}

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has been created."""

    @abstractmethod
    def schema(self) -> StructType:
        """Return the table schema, without listing data files where possible."""

    @abstractmethod
    def stored_partition_column(self) -> str | None:
        """Return the column that the stored files are actually partitioned by, if any."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table's current rows."""

    @abstractmethod
    def stream(self, **options: str | int) -> DataFrame:
        """Stream the current rows and all later appends. Rewritten files would be reprocessed."""

    @abstractmethod
    def refresh(self) -> None:
        """Refresh table metadata to pick up externally added files."""

    @abstractmethod
    def widen(self, schema: StructType) -> None:
        """Add any new columns in ``schema``. Existing files are unchanged and read as null for them."""

    @abstractmethod
    def _store(self, df: DataFrame, mode: str, options: Mapping[str, str]) -> None:
        """Run one Spark write in ``append`` or ``overwrite`` mode, creating the table if missing."""

    @property
    def history(self) -> History:
        """The write history stored with the table."""
        if self._history is None or self._history.table_location != self.location:
            self._history = History(self.spark, self.location)
        return self._history

    def read_partitions(self, partition_values: Iterable[PartitionValue]) -> DataFrame:
        """Read the given partitions, pruning all others."""
        return self.read().filter(
            build_partition_filter(self.partition_column, partition_values)
        )

    def is_written(self) -> bool:
        """Return whether any write to the table has completed."""
        return self.exists() and self.history.latest() is not None

    def size(self) -> int:
        """Return the row count, taken from the history when available."""
        recorded_count = self._recorded_size()
        return self.read().count() if recorded_count is None else recorded_count

    def rewrites(self) -> int:
        """Return the rewrite count. A stream can read the table only while this stays unchanged."""
        latest = self.history.latest()
        return latest.rewrites if latest else 0

    def rewritten_after(self, rewrite_count: int) -> Column:
        """Return a file name predicate matching rows from rewrites after the first ``rewrite_count``."""
        file_name = col("_metadata.file_name")
        return file_name.startswith(self._rewrite_mark()) & (
            file_name >= self._rewrite_mark(rewrite_count + 1)
        )

    def auto_manifest(self) -> bool:
        """Return whether the manifest is refreshed automatically after each write."""
        latest = self.history.latest()
        return bool(latest and latest.auto_manifest)

    def set_auto_manifest(self, enabled: bool) -> None:
        """Persist whether each write, by table name or by path, refreshes the manifest.

        Writes refresh only the partitions they changed, so enabling this first writes a full manifest.
        """
        if enabled:
            write_manifest(self)
        self.history.record(
            "SET MANIFEST", "alter", 0, self._recorded_size(), self.schema(), enabled
        )

    def require_other_than(self, source: "Table") -> None:
        """Raise if ``source`` has the same location, since an overwrite would delete its own input."""
        if self.exists() and self.location == source.location:
            raise ValueError(f"{source.address} and {self.address} are the same table")

    def append(self, df: DataFrame, regroup: bool = True) -> WriteResult:
        """Append rows. Not idempotent: repeating the call writes duplicates."""
        return self._append(
            df, "WRITE", self._recorded_size() if self.exists() else 0, regroup
        )

    def append_once(
        self,
        df: DataFrame,
        load_id: str,
        key: Sequence[str] | None = None,
        regroup: bool = True,
    ) -> WriteResult:
        """Append rows idempotently, adding a ``load_id`` column so that a retry writes only missing rows.

        Nothing is deleted, which preserves exactly-once semantics for downstream streams. Existing rows
        are matched on ``key``; without one, whole rows are compared, respecting duplicate counts. IDs
        that differ only in an increasing numeric suffix, such as a stream's, share one marker file.
        """
        df = df.withColumn(LOAD_ID, lit(load_id))
        self.widen(df.schema)
        if not self._begin_first_attempt(load_id) and self.exists():
            self.refresh()
            existing_df = self.read().filter(col(LOAD_ID) == load_id).select(df.columns)
            missing_df = (
                except_by_key(df, existing_df, key)
                if key
                else df.exceptAll(existing_df)
            )
            return self._append(missing_df, "RETRY", size_before=None, regroup=True)
        return self.append(df, regroup)

    def overwrite(self, df: DataFrame, regroup: bool = True) -> WriteResult:
        """Overwrite all rows, and the schema if it differs. The history is preserved."""
        result = self._replace_all(df, regroup)
        self._finish("WRITE", "overwrite", result, table_rows=result.rows, changed=None)
        return result

    def replace_partitions(
        self, df: DataFrame, operation: str = "WRITE", regroup: bool = True
    ) -> WriteResult:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        ``df`` may be derived from this table: old files are kept until all new ones are written.
        """
        options = (
            self._rewriting(DYNAMIC_OVERWRITE_OPTIONS)
            if self.exists()
            else DYNAMIC_OVERWRITE_OPTIONS
        )
        result = self._write(self._conform(df), "overwrite", options, regroup)
        self._finish(operation, "replace", result, table_rows=None, changed=result.keys)
        return result

    def _begin_first_attempt(self, load_id: str) -> bool:
        """Mark the load as attempted. Return False if it may have been attempted before."""
        prefix, digits = re.fullmatch(
            r"(.*?)([0-9]{0,18})", load_id, re.DOTALL
        ).groups()
        marker_dir = files.join(
            self.location, "_loads", f"series-{quote(prefix, safe='')}"
        )
        markers = self._attempts.setdefault(
            marker_dir,
            files.RollingFileWriter(self.spark, marker_dir, ".attempted", 18),
        )
        last_sequence_no = markers.last_number()
        sequence_no = int(digits or 0)
        if (
            is_first_attempt := last_sequence_no is None
            or last_sequence_no < sequence_no
        ):
            markers.add(sequence_no)
        return is_first_attempt

    def _rewrite_mark(self, rewrite_no: int | None = None) -> str:
        """Return the table-specific file name prefix for the given rewrite, or for any rewrite if omitted."""
        prefix = f"part-{zlib.crc32(files.qualify_path(self.spark, self.location).encode()):08x}-rewrite"
        return prefix if rewrite_no is None else f"{prefix}{rewrite_no:010d}"

    def _rewriting(self, options: Mapping[str, str]) -> dict[str, str]:
        """Add the next rewrite's file prefix to ``options`` so that streams do not treat it as an append."""
        return {
            **options,
            "mapreduce.output.basename": self._rewrite_mark(self.rewrites() + 1),
        }

    def _append(
        self, df: DataFrame, operation: str, size_before: int | None, regroup: bool
    ) -> WriteResult:
        # A killed writer leaves committed task output under its attempt ID, and the next job
        # with the same ID would commit that output along with its own.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30))
        }
        result = self._write(self._conform(df), "append", attempt_options, regroup)
        if size_before is None:
            self._finish(operation, "append", result, self.read().count(), changed=None)
        else:
            self._finish(
                operation, "append", result, size_before + result.rows, result.keys
            )
        return result

    def _replace_all(self, df: DataFrame, regroup: bool) -> WriteResult:
        # Spark clears the directory just before the final stage. Unless a shuffle has computed the
        # rows by then, materialize them first so that a failure does not destroy the existing data.
        is_shuffled = regroup and self.partition_column
        options = self._rewriting(STATIC_OVERWRITE_OPTIONS)
        with ScratchDir(self.spark) as scratch:
            if self.exists() and not is_shuffled:
                df = scratch.keep(df)
            with self.history.preserved():
                return self._write(df, "overwrite", options, regroup)

    def _write(
        self, df: DataFrame, mode: str, options: Mapping[str, str], regroup: bool
    ) -> WriteResult:
        self._require_no_sink_log()
        metric_exprs = [count("*").alias("rows")]
        scan_conf = {}
        if self.partition_column:
            metric_exprs.append(collect_key_set(self.partition_column).alias("keys"))
            if regroup:
                df = rebalance_by_partition(df, self.partition_column)
            if jvm.get_max_partition_bytes(self.spark) > SORTED_FILE_BYTES_PER_TASK:
                scan_conf = {
                    "spark.sql.files.maxPartitionBytes": str(SORTED_FILE_BYTES_PER_TASK)
                }
        # Observe after the last shuffle, where retried tasks are not double-counted.
        observation = Observation()
        with settings(self.spark, scan_conf):
            self._store(df.observe(observation, *metric_exprs), mode, options)
        metrics = observation.get
        return WriteResult(
            metrics["rows"], parse_key_set(metrics.get("keys", "[]")), df.schema
        )

    def _require_no_sink_log(self) -> None:
        if self.exists() and files.exists(
            self.spark, files.join(self.location, "_spark_metadata")
        ):
            raise ValueError(
                f"{self.address} belongs to a stream; other changes would go unseen"
            )

    def _new_fields(self, schema: StructType) -> list[StructField]:
        existing_columns = self.schema().fieldNames()
        return [
            field for field in schema.toNullable() if field.name not in existing_columns
        ]

    def _conform(self, df: DataFrame) -> DataFrame:
        """Align ``df`` with the table schema, filling missing columns with null."""
        if not self.exists():
            return df
        schema = self.schema()
        if unknown_columns := [name for name in df.columns if name not in schema.names]:
            raise ValueError(
                f"{self.address} has no columns {unknown_columns}; widen it first"
            )
        if missing_columns := [
            name
            for name in ARRIVAL_COLUMNS
            if name in schema.names and name not in df.columns
        ]:
            raise ValueError(
                f"the loads of {self.address} are numbered, so new rows need {missing_columns}"
            )
        return df.to(schema.toNullable())

    def _recorded_size(self) -> int | None:
        latest = self.history.latest()
        return latest.table_rows if latest else None

    def _finish(
        self,
        operation: str,
        write_mode: str,
        result: WriteResult,
        table_rows: int | None,
        changed: set[PartitionValue] | None,
    ) -> None:
        """Record a successful write. ``changed`` is ``None`` if any partition may have changed."""
        self.history.record(
            operation, write_mode, result.rows, table_rows, result.schema
        )
        if self.partition_column and self.auto_manifest():
            write_manifest(self, changed)
