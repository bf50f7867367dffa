"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized result survives executor loss, truncates the lineage of iterative jobs, and gives the
planner accurate size statistics, so Spark broadcasts it only when it really is small.
"""

import tempfile
import uuid
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from staylake import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="staylake-"))
    return sc.getCheckpointDir()


class ScratchDir:
    """A new, uniquely named directory under the shared root.

    When used as a context manager, it is deleted on exit. Otherwise it is retained until the application
    ends, which suits DataFrames that are returned for lazy evaluation.
    """

    def __init__(self, spark: SparkSession):
        self.name = f"staylake_{uuid.uuid4().hex}"
        self._system, path = files.hadoop_path(
            spark, files.join(get_shared_root(spark), self.name)
        )
        self._own_folder = self._system.makeQualified(path)
        self._system.mkdirs(self._own_folder)
        self._system.deleteOnExit(self._own_folder)
        self.location = self._own_folder.toString()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._system.delete(self._own_folder, True)
        self._system.cancelDeleteOnExit(self._own_folder)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads the written files."""
        location = files.join(self.location, uuid.uuid4().hex)
        rows.write.parquet(location)
        return rows.sparkSession.read.schema(rows.schema).parquet(location)

    def keep_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`keep`, but also return aggregate metrics observed in the same pass."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        return self.keep(rows.observe(observation, *metric_columns)), observation.get

    def keep_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`keep`, but also return the row count."""
        materialized_df, metrics = self.keep_measured(rows, row_count=count("*"))
        return materialized_df, metrics["row_count"]


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a scratch directory that is retained until the application ends."""
    return ScratchDir(rows.sparkSession).keep(rows)
