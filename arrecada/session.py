"""Session settings and the shared work folder.

Jobs that cut lineage (checkpoints), land streams or write tables need a
folder every executor can reach.  It is the folder the cluster names in
``spark.checkpoint.dir``; only a local session without one gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings a job session should carry: adaptive execution re-plans joins and
#: partition counts from runtime sizes and splits skewed join partitions;
#: streaming state (seen lines, current rows per certificate) lives in RocksDB,
#: off the executor heap.  In ANSI mode a number that does not fit fails the job
#: instead of becoming null.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Parquet settings for the fact, a long table of numbers, which takes about half the room with them.
#: Tables that are looked up keep the default: Spark judges by their file size whether to broadcast them.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}


def build_session(master: str | None = None, app_name: str = "arrecada",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  When it is unset, a local session
    gets a fresh temporary folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for "
            "checkpoints and intermediate tables")
    local = tempfile.mkdtemp(prefix="arrecada-")
    sc.setCheckpointDir(local)
    return local


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder, for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the work folder, for plans that read it several times."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
