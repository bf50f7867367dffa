"""Path-based tables, identified by their storage location."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staylake import files
from staylake.tables.base import PARQUET, Table
from staylake.tables.partitions import PartitionValue, read_folders


class FolderTable(Table):
    """A directory of data files that does not need to be registered in a catalog.

    The schema is stored in the history, so the table reads correctly when empty or after schema
    evolution. For externally written directories it is inferred from the files. ``file_format`` can be
    any Spark file format, such as ORC, but manifests and compaction require Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_column: str | None = "day_key",
        file_format: str = PARQUET,
    ):
        self.file_format = file_format
        self.location = files.qualify_path(spark, location)
        super().__init__(spark, self.location, partition_column)

    def exists(self) -> bool:
        return bool(
            self.history.latest()
            or files.find_last_match(self.spark, self.location, "[^_.]*")
        )

    def schema(self) -> StructType:
        latest = self.history.latest()
        return latest.schema if latest else self.read().schema

    def stored_partition_column(self) -> str | None:
        partition_dir = files.find_last_match(self.spark, self.location, "*=*")
        return partition_dir and partition_dir.rpartition("/")[2].partition("=")[0]

    def read(self) -> DataFrame:
        latest = self.history.latest()
        reader = self.spark.read.schema(latest.schema) if latest else self.spark.read
        return reader.load(files.literal(self.location), self.file_format)

    def read_partitions(self, partition_values: Iterable[PartitionValue]) -> DataFrame:
        """Read the given partitions without listing the others, which a stream would otherwise do every batch."""
        column = self.partition_column
        if not self.is_written() or self.stored_partition_column() != column:
            return super().read_partitions(partition_values)
        return read_folders(
            self.spark,
            self.location,
            self.file_format,
            self.schema(),
            column,
            partition_values,
        )

    def stream(self, **options: str | int) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema()).options(**options)
        return reader.load(files.literal(self.location), self.file_format)

    def refresh(self) -> None:
        """No-op: every read lists the directory again."""

    def widen(self, schema: StructType) -> None:
        if self.exists() and (new_fields := self._new_fields(schema)):
            merged_schema = StructType([*self.schema(), *new_fields])
            self.history.record(
                "ADD COLUMNS", "alter", 0, self._recorded_size(), merged_schema
            )

    def _store(self, df: DataFrame, mode: str, options: Mapping[str, str]) -> None:
        df.write.options(**options).save(
            self.location, self.file_format, mode, self.partition_column
        )
