"""Streaming jobs over debt rows arriving as Parquet files, in any order and batching.

Every job keeps its progress in a checkpoint folder, so a restart resumes
where the last committed micro-batch ended.  Sinks are exactly-once:

* appends go to Spark's file sink, which commits each batch in its own log;
* reports and current-state tables are written by ``foreachBatch`` as one
  published version per batch (see ``arrecada.sources.versioned``); a batch
  replayed after a failure finds its version already published and is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrecada.functions.dates import parse_date_text
from arrecada.functions.money import exact_sum, to_cents, weighted_amount
from arrecada.operators.broadcast import bounded_broadcast
from arrecada.plans.fact import certificate_feed_counts
from arrecada.plans.dimensions import debt_type_dimension
from arrecada.plans.versions import STATE_COLUMNS, status_rank
from arrecada.session import work_dir
from arrecada.sources.buckets import read_state, upsert
from arrecada.sources.feeds import FEED_SCHEMAS, Feeds
from arrecada.sources.versioned import current_version, is_published, new_version, publish


#: Landing table: every debt column plus the two parsed dates.
LANDING_SCHEMA = T.StructType(FEED_SCHEMAS["debts"].fields + [
    T.StructField("data_cadastro", T.DateType(), True),
    T.StructField("data_situacao", T.DateType(), True)])


def debt_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Debt rows as a stream of the Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(FEED_SCHEMAS["debts"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def debt_feed_stream(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The debt feed of a feeds folder as a stream.

    ``debts.parquet`` may be a folder that files keep landing in, or a
    single file, which is then picked out of the feeds folder by name.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{feeds_dir.rstrip('/')}/debts.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return debt_stream(spark, path.toString())
    return debt_stream(spark, feeds_dir, file_glob="debts.parquet")


def with_parsed_dates(rows: DataFrame) -> DataFrame:
    """Debt rows plus their registration and status dates (null when unknown)."""
    return rows.withColumn("data_cadastro", parse_date_text(F.col("datCadastramento"))).withColumn(
        "data_situacao", parse_date_text(F.col("DatSituacao")))


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def land_debts(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Append every arriving debt row, with parsed dates, to a Parquet table."""
    _run(with_parsed_dates(stream).writeStream.format("parquet").option("path", target)
         .outputMode("append"), checkpoint)
    return spark.read.schema(LANDING_SCHEMA).parquet(target)


def dedup_debt_lines(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str
                     ) -> DataFrame:
    """Emit each source line once, however often and whenever it is delivered again.

    The seen lines live in the streaming state store (keyed by file line,
    spread over the shuffle partitions; a RocksDB store keeps it off-heap).
    """
    _run(stream.dropDuplicates(["file_line"]).writeStream.format("parquet")
         .option("path", target).outputMode("append"), checkpoint)
    return spark.read.schema(FEED_SCHEMAS["debts"]).parquet(target)


def _publish_each_batch(spark: SparkSession, target: str):
    """A ``foreachBatch`` writer that publishes each micro-batch as the whole new table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if not is_published(spark, target, batch_id + 1):
            attempt = new_version(spark, target, batch_id + 1)
            batch.write.mode("errorifexists").parquet(attempt)
            publish(spark, attempt)
    return write


def read_published(spark: SparkSession, target: str, schema) -> DataFrame:
    """The latest published version of a table written by ``_publish_each_batch``."""
    version = current_version(spark, target)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version)


def registrations_by_month(spark: SparkSession, stream: DataFrame, target: str,
                           checkpoint: str) -> DataFrame:
    """Debt rows per registration month, every row counted however late it arrives."""
    months = (with_parsed_dates(stream).where(F.col("data_cadastro").isNotNull())
              .groupBy(F.year("data_cadastro").cast("int").alias("ano"),
                       F.month("data_cadastro").cast("int").alias("mes"))
              .agg(F.count(F.lit(1)).alias("quantidade")))
    _run(months.writeStream.outputMode("complete")
         .foreachBatch(_publish_each_batch(spark, target)), checkpoint)
    return read_published(spark, target, "ano int, mes int, quantidade bigint")


def balance_by_type(spark: SparkSession, feeds: Feeds, stream: DataFrame, target: str,
                    checkpoint: str) -> DataFrame:
    """Net balance per debt type name, kept current as debt rows arrive.

    Each arriving debt row stands for as many fact rows as its certificate has
    scores times links; those counts and the type names are static and are
    materialised once before the stream starts.
    """
    work_dir(spark)
    counts = certificate_feed_counts(feeds).checkpoint()
    types = bounded_broadcast(debt_type_dimension(feeds).select("id_natureza_nk", "nome_natureza"),
                              feeds.debt_types)
    rows = (stream.join(types, stream["idNaturezaDivida"] == types["id_natureza_nk"])
            .join(counts, "numCDA", "left")
            .withColumn("_w", F.greatest(F.coalesce("score_rows", F.lit(0)), F.lit(1))
                        * F.greatest(F.coalesce("link_rows", F.lit(0)), F.lit(1))))
    report = rows.groupBy(F.col("nome_natureza").alias("name")).agg(
        exact_sum(weighted_amount(to_cents(F.col("ValSaldo")), F.col("_w"))).alias("Saldo"))
    _run(report.writeStream.outputMode("complete")
         .foreachBatch(_publish_each_batch(spark, target)), checkpoint)
    return read_published(spark, target, "name string, Saldo decimal(28,2)")


def _merge_state(previous: DataFrame, updates: DataFrame) -> DataFrame:
    kept = previous.join(updates.select("numCDA"), "numCDA", "left_anti")
    return kept.unionByName(updates.select(*STATE_COLUMNS))


def latest_status(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str
                  ) -> DataFrame:
    """Current state per certificate: the row with the latest valid status date.

    The best row per certificate is kept in the streaming state; each batch
    emits only the certificates it changed (update mode), which are upserted
    into the published state table: only their buckets are rewritten.  Late rows with older dates never win.
    """
    rows = stream.withColumn("status_date", parse_date_text(F.col("DatSituacao")))
    best = (rows.groupBy("numCDA")
            .agg(F.max_by(F.struct(*[F.col(c) for c in STATE_COLUMNS[1:]]),
                          status_rank(F.col("status_date"), F.col("file_line"))).alias("_s"))
            .select("numCDA", *[F.col(f"_s.{c}").alias(c) for c in STATE_COLUMNS[1:]]))
    schema = best.schema

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_published(spark, target, batch_id + 1):
            upsert(spark, target, schema, "numCDA", batch, _merge_state, number=batch_id + 1)

    _run(best.writeStream.outputMode("update").foreachBatch(merge_batch), checkpoint)
    return read_state(spark, target, schema)

_DATE_SQL = r"""CASE WHEN regexp_full_match(trim({c}),
    '\d{{4}}-\d{{2}}-\d{{2}}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
  AND year(try_strptime(substr(trim({c}), 1, 10), '%Y-%m-%d')) BETWEEN 1678 AND 2261
  THEN CAST(try_strptime(substr(trim({c}), 1, 10), '%Y-%m-%d') AS DATE) END"""

#: Brute-force SQL (DuckDB) of the final state of each streaming job.
STREAMING_DEBT_LANDING_SQL = ("SELECT *, " + _DATE_SQL.format(c="datCadastramento")
                              + " AS data_cadastro, " + _DATE_SQL.format(c="DatSituacao")
                              + " AS data_situacao FROM debts")

STREAMING_DEBT_DEDUP_SQL = "SELECT DISTINCT * FROM debts"

STREAMING_REGISTRATIONS_BY_MONTH_SQL = """
SELECT CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes, count(*) AS quantidade
FROM (SELECT """ + _DATE_SQL.format(c="datCadastramento") + """ AS d FROM debts)
WHERE d IS NOT NULL GROUP BY 1, 2"""
