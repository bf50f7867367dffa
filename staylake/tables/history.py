"""Table audit log: one JSON line per completed write, stored in the table's ``_history`` folder.

Consecutive writes from the same run share a file, so even a stream with a short trigger interval
produces few files.
"""

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, timestamp_millis
from pyspark.sql.types import StructType

from staylake import files

_ENTRY_SCHEMA = (
    "version bigint, written_ms bigint, operation string, write_mode string, "
    "num_rows bigint, table_rows bigint"
)
_ENTRIES_PER_FILE = 1000
_REWRITING_MODES = ("overwrite", "replace")


@dataclass(frozen=True)
class HistoryEntry:
    """Metadata for one completed write.

    ``write_mode`` is ``append``, ``overwrite``, ``replace`` (selected partitions) or ``alter`` (no
    data written). ``num_rows`` is the number of rows written and ``table_rows`` is the table's row
    count after the write, or ``None`` if partitions were removed without being counted.
    ``rewrites`` is the cumulative number of writes that replaced existing files, and
    ``auto_manifest`` indicates whether every write must refresh the manifest.
    """

    version: int
    written_ms: int
    operation: str
    write_mode: str
    num_rows: int
    table_rows: int | None
    rewrites: int
    columns: str
    auto_manifest: bool = False

    @property
    def schema(self) -> StructType:
        """The table schema after this write."""
        return StructType.fromJson(json.loads(self.columns))


class History:
    """Reads and appends to the write history of the table at ``table_location``."""

    def __init__(self, spark: SparkSession, table_location: str):
        self.spark = spark
        self.table_location = table_location
        self.folder = files.join(table_location, "_history")
        parent, _, name = table_location.rstrip("/").rpartition("/")
        self._parked = files.join(parent, f".{name}.history")
        self._files = files.RollingFileWriter(spark, self.folder, ".json", digits=12)
        self._own_lines: list[str] = []
        self._own_last: HistoryEntry | None = None

    def read(self) -> DataFrame:
        """Return one row per write, newest first; see :class:`HistoryEntry`.

        The result must be consumed before the next write.
        """
        paths = map(
            files.literal, files.list_matches(self.spark, self.folder, "*.json")
        )
        entries = self.spark.read.schema(_ENTRY_SCHEMA).json(list(paths)).distinct()
        entries = entries.withColumn("written_at", timestamp_millis("written_ms"))
        columns = [
            "version",
            "written_at",
            "operation",
            "write_mode",
            "num_rows",
            "table_rows",
        ]
        return entries.select(columns).orderBy(desc("version"))

    def latest(self) -> HistoryEntry | None:
        """Return the latest entry, or ``None`` if the history is empty."""
        text = self._files.last_text()
        return HistoryEntry(**json.loads(text.splitlines()[-1])) if text else None

    def record(
        self,
        operation: str,
        write_mode: str,
        num_rows: int,
        table_rows: int | None,
        schema: StructType,
        auto_manifest: bool | None = None,
    ) -> HistoryEntry:
        """Append the next version. Timestamps never decrease, even if the clock moves backwards."""
        self._bring_back()
        previous = self.latest()
        now_ms = time.time_ns() // 1_000_000
        entry = HistoryEntry(
            version=previous.version + 1 if previous else 0,
            written_ms=max(now_ms, previous.written_ms) if previous else now_ms,
            operation=operation,
            write_mode=write_mode,
            num_rows=num_rows,
            table_rows=table_rows,
            rewrites=(previous.rewrites if previous else 0)
            + (write_mode in _REWRITING_MODES),
            columns=schema.json(),
            auto_manifest=(
                bool(previous and previous.auto_manifest)
                if auto_manifest is None
                else auto_manifest
            ),
        )
        reuse_file = (
            previous == self._own_last and len(self._own_lines) < _ENTRIES_PER_FILE
        )
        existing_lines = self._own_lines if reuse_file else []
        self._files.add(
            entry.version,
            "".join([*existing_lines, _to_json_line(entry)]),
            replace_own=reuse_file,
        )
        # Only the latest entry's schema is ever read, so omit it from the cached lines.
        self._own_lines, self._own_last = [
            *existing_lines,
            _to_json_line(replace(entry, columns="")),
        ], entry
        return entry

    def copy_to(self, target: "History") -> None:
        """Copy all entries to the empty history of a table that will replace this one."""
        for path in files.list_matches(self.spark, self.folder, "*.json"):
            target_path = files.join(target.folder, path.rpartition("/")[2])
            files.create_text_file(
                self.spark, target_path, files.read_text(self.spark, path)
            )

    @contextmanager
    def preserved(self) -> Iterator[None]:
        """Preserve the history across a block that clears the table folder.

        The history is moved, not copied, to a temporary sibling folder and restored on exit.
        """
        self._bring_back()
        if files.exists(self.spark, self.folder):
            files.move(self.spark, self.folder, self._parked)
        try:
            yield
        finally:
            self._bring_back()

    def _bring_back(self) -> None:
        """Restore the history from its temporary folder, including one left by a crashed writer."""
        if files.exists(self.spark, self._parked):
            files.move(self.spark, self._parked, self.folder)


def _to_json_line(entry: HistoryEntry) -> str:
    return json.dumps(asdict(entry)) + "\n"
