"""Streaming ingestion of CSV files from a landing folder."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from staylake import files
from staylake.operators.bookings import with_load_metadata, parse_bookings
from staylake.schemas import BOOKING_SCHEMA
from staylake.scratch import ScratchDir
from staylake.sources.csv_files import COMMA_SEPARATED, CsvDialect, csv_scan
from staylake.sources.scans import BINARY_FILE_SCHEMA
from staylake.streaming.subscription import Subscription, with_batch_time
from staylake.tables import Table

FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class LandingFolder:
    """Streaming source of file paths from a folder into which fully written files are moved.

    Spark's streaming CSV reader would apply one column order to all files. Streaming only the paths
    lets Spark track new files while each file is parsed using its own header.
    """

    spark: SparkSession
    location: str

    def stream(self, **options: str | int) -> DataFrame:
        """Return a stream with the ``path`` of every existing and newly arriving file."""
        defaults = {
            "maxFilesPerTrigger": FILES_PER_BATCH,
            "recursiveFileLookup": "true",
        }
        reader = self.spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        files_df = reader.options(**defaults | options).load(
            files.literal(self.location)
        )
        return files_df.select("path")

    def rewrites(self) -> int:
        """Return 0, since an overwritten file keeps its path and is not reprocessed."""
        return 0

    def rewritten_after(self, rewrite_count: int) -> Column:
        """Return an always-false predicate, since overwritten files are not reprocessed."""
        return lit(False)

    def stored_partition_column(self) -> None:
        """Return ``None``, since the landing folder is not partitioned."""


def start_csv_ingest(
    landing: Subscription,
    target: Table,
    dialect: CsvDialect = COMMA_SEPARATED,
    first_load_no: int | None = None,
) -> StreamingQuery:
    """Append the bookings from every file in a :class:`LandingFolder` to ``target``, exactly once.

    If ``first_load_no`` is set, each batch gets a sequential ``load_no`` and its own ``received_at``.
    The setting is saved with the checkpoint on the first start, so a replayed batch gets the same values.
    """
    first_load_no = landing.remember("first_load_no", lambda: first_load_no)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Only one batch of paths is collected to the driver; the executors read the file contents.
        if new_files := batch_df.collect():
            with ScratchDir(landing.spark) as scratch:
                paths = [files.literal(file.path) for file in new_files]
                bookings_df = parse_bookings(
                    csv_scan(landing.spark, paths, dialect=dialect, scratch=scratch)
                )
                if first_load_no is not None:
                    batch_time = timestamp_millis(lit(new_files[0].began_ms))
                    bookings_df = with_load_metadata(
                        bookings_df, first_load_no + batch_id, batch_time
                    )
                target.append_once(bookings_df, landing.load_id(batch_id))

    target.widen(BOOKING_SCHEMA)
    return landing.for_each_batch(with_batch_time(landing.rows()), ingest_batch)
