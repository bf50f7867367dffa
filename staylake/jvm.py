"""JVM helpers for features with no public PySpark API. Only this module uses PySpark's private attributes."""

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession


def get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a class in the session's JVM by its fully qualified name."""
    return getattr(spark._jvm, name)


def get_hadoop_configuration(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration the session uses for reads and writes, including credentials."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_max_partition_bytes(spark: SparkSession) -> int:
    """``spark.sql.files.maxPartitionBytes`` in bytes: how much of a table's files one task reads."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For stored data it is based on file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
