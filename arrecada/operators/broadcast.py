"""Broadcast a join side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest total size of the files a broadcast side is derived from.
DEFAULT_MAX_BROADCAST_BYTES = 8 * 1024 * 1024


def source_bytes(spark: SparkSession, df: DataFrame) -> int | None:
    """Total size of the files ``df`` reads, from a file-system listing (no Spark job).

    None when it reads no files, as a database table or rows in memory: its size is unknown.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = df.inputFiles()
    if not files:
        return None
    total = 0
    for name in files:
        path = jvm.org.apache.hadoop.fs.Path(name)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


def bounded_broadcast(df: DataFrame, bound_source: DataFrame | None = None,
                      max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Return ``df`` with a broadcast hint if the files it derives from are small.

    ``bound_source`` is the raw feed ``df`` was derived from (a dimension
    never has more rows than its feed).  Above the bound the side is returned
    unhinted and the planner decides from runtime statistics.
    """
    source = bound_source if bound_source is not None else df
    size = source_bytes(source.sparkSession, source)
    return F.broadcast(df) if size is not None and size <= max_bytes else df
