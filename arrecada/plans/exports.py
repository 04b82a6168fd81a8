"""Exports: the flat debt table, JSON report records, CSV feeds and a database load."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrecada.plans import curves, reports
from arrecada.plans.fact import WAREHOUSE_CTES_SQL, build_dimensions, debt_fact
from arrecada.session import fresh_path, stored
from arrecada.sources.csv import read_feed_csv, write_feed_csv
from arrecada.sources.feeds import FEED_NAMES, Feeds


#: Largest number of rows in one file of the flat export.
MAX_ROWS_PER_FILE = 5_000_000


def flat_debt_rows(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Every fact row with its type, status, debtor and registration date."""
    fact, names = _fact_and_names(spark, feeds)
    return names(fact)


def _fact_and_names(spark: SparkSession, feeds: Feeds) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """The fact with its debtors, and the function that adds the names from the short dimensions."""
    dims = build_dimensions(spark, feeds, debtors=True, calendar=True)
    dims = replace(dims, debtors=stored(dims.debtors, "debtors"))
    debtors = dims.debtors.select("id_devedor_sk", F.col("nome").alias("nome_devedor"),
                                  "tipo_pessoa", "documento")
    days = F.broadcast(dims.calendar.select(
        F.col("id_tempo_sk").alias("id_tempo_cadastro_sk"),
        F.col("data_completa").alias("data_cadastro")))  # bounded by the year range

    def names(rows: DataFrame) -> DataFrame:
        return (rows
                .join(dims.types.select("id_natureza_sk", "nome_natureza"), "id_natureza_sk", "left")
                .join(dims.statuses.select("id_situacao_sk", "nome_situacao"), "id_situacao_sk", "left")
                .join(days, "id_tempo_cadastro_sk", "left")
                .select("id_divida_ativa", "num_cda_nk", "ano_inscricao", "valor_saldo",
                        "prob_recuperacao", "flag_saldo_negativo", "cod_fase_cobranca",
                        "nome_natureza", "nome_situacao", "nome_devedor", "tipo_pessoa",
                        "documento", "data_cadastro"))

    return debt_fact(spark, feeds, dims).join(debtors, "id_devedor_sk", "left").drop("id_devedor_sk"), names


def flat_debt_export(spark: SparkSession, feeds: Feeds, target: str | None = None) -> DataFrame:
    """Write the flat debt table partitioned by enrolment year; return what was written.

    A year is written by one task for every ``MAX_ROWS_PER_FILE`` of its debts,
    so small years fill one file and large ones many full files.  Readers
    filtering on a year read only its folder.  Rows are dealt out by year
    before the names of types and statuses make them long.
    """
    target = target or fresh_path(spark, "flat_debt")
    fact, names = _fact_and_names(spark, feeds)
    years = feeds.debts.groupBy(F.col("anoInscricao").alias("_year")).agg(
        F.ceil(F.count(F.lit(1)) / MAX_ROWS_PER_FILE).alias("_files"))
    spread = fact.join(F.broadcast(years), F.col("ano_inscricao").eqNullSafe(F.col("_year")), "left")
    rows = names(spread.repartition("ano_inscricao", F.pmod(F.xxhash64("id_divida_ativa"), F.col("_files"))))
    (rows.write.mode("errorifexists").option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
     .partitionBy("ano_inscricao").parquet(target))
    written = spark.read.parquet(target)
    return written.select(*rows.columns)


#: The summary reports served as JSON, by name.
JSON_REPORTS = {
    "count_by_debt_type": reports.count_by_debt_type,
    "balance_by_debt_type": reports.balance_by_debt_type,
    "enrolments_by_year": reports.enrolments_by_year,
    "status_distribution": reports.status_distribution,
    "cumulative_balance_curve": curves.cumulative_balance_curve,
}


def report_records(df: DataFrame) -> DataFrame:
    """Each row as one JSON object keyed by column name; nulls are written as null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
                     .alias("record"))


def report_json_export(spark: SparkSession, feeds: Feeds, target: str | None = None
                       ) -> DataFrame:
    """Write the five summary reports as JSON lines, one folder per report;
    return ``report, record`` read back from the files."""
    target = target or fresh_path(spark, "reports_json")
    out = None
    for name, plan in JSON_REPORTS.items():
        report_records(plan(spark, feeds)).coalesce(1).write.mode("errorifexists").text(
            f"{target}/{name}")
        back = spark.read.text(f"{target}/{name}").select(
            F.lit(name).alias("report"), F.col("value").alias("record"))
        out = back if out is None else out.unionByName(back)
    return out


def feed_csv_ingest(spark: SparkSession, feeds: Feeds, target: str | None = None) -> DataFrame:
    """Write each feed as CSV (columns reversed), read it back by header name, and
    compare: rows read and rows that differ from the source as a multiset."""
    target = target or fresh_path(spark, "feeds_csv")
    out = None
    for name in FEED_NAMES:
        source = getattr(feeds, name)
        reversed_cols = list(reversed(source.columns))
        write_feed_csv(source.select(*reversed_cols), f"{target}/{name}")
        back = read_feed_csv(spark, f"{target}/{name}", name, store=False)
        expected = source.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                                  if dict(source.dtypes)[c] == "string" else F.col(c)
                                  for c in source.columns])
        both = expected.withColumn("_side", F.lit(1)).unionByName(back.withColumn("_side", F.lit(-1)))
        copies = both.groupBy(*source.columns).agg(F.abs(F.sum("_side")).alias("_diff"),
                                                   F.count_if(F.col("_side") == -1).alias("_read"))
        row = copies.agg(F.coalesce(F.sum("_read"), F.lit(0)).cast("long").alias("rows_read"),
                         F.coalesce(F.sum("_diff"), F.lit(0)).cast("long").alias("mismatched_rows"))
        row = row.select(F.lit(name).alias("table_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def load_warehouse_to_database(spark: SparkSession, tables: dict[str, DataFrame], url: str,
                               properties: dict[str, str]) -> None:
    """Replace the warehouse tables in a relational database over JDBC.

    The five tables are emptied and their identity counters restarted in one
    statement, then appended dimensions first.  Needs the database's JDBC
    driver on the classpath.
    """
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    names = ", ".join(["fact_divida_ativa", "dim_devedor", "dim_divida_natureza",
                       "dim_cda_situacao", "dim_tempo"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(f"TRUNCATE TABLE {names} RESTART IDENTITY CASCADE")
        stmt.close()
    finally:
        conn.close()
    for name in ("dim_devedor", "dim_divida_natureza", "dim_cda_situacao", "dim_tempo",
                 "fact_divida_ativa"):
        tables[name].write.mode("append").jdbc(url, name, properties=properties)


#: Brute-force SQL (DuckDB) of the flat debt table.
FLAT_DEBT_EXPORT_SQL = WAREHOUSE_CTES_SQL + """
SELECT f.id_divida_ativa, f.num_cda_nk, f.ano_inscricao, f.valor_saldo, f.prob_recuperacao,
       f.flag_saldo_negativo, f.cod_fase_cobranca, t.nome_natureza, s.nome_situacao,
       d.nome AS nome_devedor, d.tipo_pessoa, d.documento,
       CASE WHEN f.id_tempo_cadastro_sk = -1 THEN NULL
            ELSE strptime(CAST(f.id_tempo_cadastro_sk AS VARCHAR), '%Y%m%d')::DATE END AS data_cadastro
FROM fact f LEFT JOIN tdim t ON f.id_natureza_sk = t.id_natureza_sk
LEFT JOIN sdim s ON f.id_situacao_sk = s.id_situacao_sk
LEFT JOIN ddim d ON f.id_devedor_sk = d.id_devedor_sk"""

#: Brute-force SQL (DuckDB) of the CSV round trip: every row read back, none different.
FEED_CSV_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_read, 0 AS mismatched_rows FROM {name}"
    for name in FEED_NAMES)
