"""Source, trigger and checkpoint configuration for streaming queries."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    current_timestamp,
    raise_error,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staylake import files
from staylake.session import settings, get_state_store_defaults
from staylake.tables import CatalogTable
from staylake.tables.partitions import rebalance_by_partition

ROWS_IN = "rows_in"
ROWS_OUT = "rows_out"
POLL_SECONDS = 2

# Moved or copied files keep their modification time, and by default Spark skips files over a week old.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}

BatchHandler = Callable[[DataFrame, int], object]


class Source(Protocol):
    """An append-only streaming source, such as a table or a landing directory."""

    spark: SparkSession

    def stream(self, **options: str | int) -> DataFrame: ...

    def rewrites(self) -> int: ...

    def rewritten_after(self, rewrite_count: int) -> Column: ...

    def stored_partition_column(self) -> str | None: ...


class SourceRewritten(RuntimeError):
    """Raised when source files were rewritten, which would make the stream reprocess their rows."""


@dataclass(frozen=True)
class Subscription:
    """Configuration for one stream over ``source``. Each target needs its own ``checkpoint`` directory.

    Without ``every_ms`` the stream processes all available data and stops, which suits scheduled
    jobs. With it, the stream triggers at that interval and runs until it is stopped.
    ``files_per_batch`` splits a large backlog into several micro-batches. ``counted`` reports exact
    input and output row counts per batch, at the cost of disabling predicate pushdown.
    """

    source: Source
    checkpoint: str
    every_ms: int | None = None
    files_per_batch: int | None = None
    counted: bool = False

    @property
    def spark(self) -> SparkSession:
        """The Spark session that runs the stream."""
        return self.source.spark

    def rows(self) -> DataFrame:
        """Read the source as a stream. A batch that reads a rewritten file fails before it commits."""
        is_rewritten = self.source.rewritten_after(self.check_source())
        rewrite_error = raise_error(f"{SourceRewritten.__name__}: {self._advice()}")
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        stream_df = self.source.stream(**_UNLIMITED_FILE_AGE_OPTIONS, **options)
        return self._count(
            stream_df.filter(when(is_rewritten, rewrite_error).otherwise(True)), ROWS_IN
        )

    def branch(self, name: str) -> "Subscription":
        """Return a copy with its own checkpoint subdirectory, for jobs with multiple targets."""
        return replace(self, checkpoint=files.join(self.checkpoint, name))

    def remember[T](self, name: str, default_factory: Callable[[], T]) -> T:
        """Return a value that is computed on the first run and persisted as JSON in the checkpoint."""
        path = files.join(self.checkpoint, "remembered", name)
        if not files.exists(self.spark, path):
            files.create_text_file(self.spark, path, json.dumps(default_factory()))
        return json.loads(files.read_text(self.spark, path))

    def once(self, name: str, step: Callable[[], object]) -> None:
        """Run ``step`` unless it has already completed for this checkpoint."""

        def run_step() -> str:
            step()
            return "done"

        self.remember(name, run_step)

    def load_id(self, batch_id: int) -> str:
        """Return an idempotency key for a batch's write, stable across replays and unique to this stream."""
        stream_id = self.remember("stream_id", lambda: uuid.uuid4().hex)
        return f"{stream_id}-{batch_id}"

    def append_to(
        self, df: DataFrame, target: CatalogTable, regroup: bool = True
    ) -> StreamingQuery:
        """Append to ``target`` through Spark's file sink, which commits each batch atomically.

        The stream must then be the only writer: Spark reads only the files in the sink's metadata log.
        Columns added to the source since the last start are added to the target schema.
        """
        partition_column = target.partition_column
        target.widen(df.schema)
        df = self._count(
            (
                rebalance_by_partition(df, partition_column)
                if partition_column and regroup
                else df
            ),
            ROWS_OUT,
        )
        writer = self._writer(df, "append")
        return writer.toTable(
            target.sql_name, format=target.file_format, partitionBy=partition_column
        )

    def for_each_batch(
        self, df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID. The last batch is replayed after a failure."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.check_source()
            # Spark disables adaptive query execution for stateful streams. The batch is already
            # planned here, and the handler needs AQE to split skewed keys and partitions.
            with settings(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
                handler(batch, batch_id)

        with settings(self.spark, get_state_store_defaults(self.spark)):
            return (
                self._writer(self._count(df, ROWS_OUT), output_mode)
                .foreachBatch(process_batch)
                .start()
            )

    def _writer(self, df: DataFrame, output_mode: str) -> DataStreamWriter:
        writer = df.writeStream.outputMode(output_mode)
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.every_ms is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.every_ms} milliseconds")

    def _count(self, df: DataFrame, metric_name: str) -> DataFrame:
        return df.observe(metric_name, count("*").alias("rows")) if self.counted else df

    def check_source(self) -> int:
        """Return the source's rewrite count at the stream's first start. Raise if it has since increased."""
        current_rewrites = self.source.rewrites()
        initial_rewrites = self.remember("source_rewrites", lambda: current_rewrites)
        if current_rewrites > initial_rewrites:
            raise SourceRewritten(self._advice())
        return initial_rewrites

    def _advice(self) -> str:
        return (
            f"the source was rewritten after the stream at {self.checkpoint} began; "
            "start again with a new checkpoint and an empty target"
        )


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add ``began_ms``, the micro-batch's original start time, which Spark preserves across replays."""
    return df.withColumn("began_ms", unix_millis(current_timestamp()))


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for the duration of the block so that multiple actions compute it only once."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def finish(
    *queries: StreamingQuery, on_poll: Callable[[], None] = lambda: None
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    ``on_poll`` is called every few seconds, and once more at the end.
    """
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]
            on_poll()
    finally:
        for query in queries:
            query.stop()
