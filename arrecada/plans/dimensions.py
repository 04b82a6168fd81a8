"""The four dimensions of the debt star schema.

Surrogate keys number members 1..n without gaps in the order their natural
key first appears in its feed.  The type and status lists are fixed
reference lists, so they are numbered with one small window; the debtor
dimension grows with the data and is numbered with the range-split operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrecada.functions.categories import UNKNOWN_DEBTOR_NAME, tax_category
from arrecada.functions.dates import UNKNOWN_DATE_KEY, date_key, parse_date_text
from arrecada.operators.keep_first import keep_first
from arrecada.operators.numbering import ROWS_PER_RANGE, dense_number, line_bounds
from arrecada.sources.feeds import Feeds

#: Reference lists above this size are numbered with the range-split operator.
SMALL_LIST_ROWS = 100_000


def _number_small_list(firsts: DataFrame, out: str) -> DataFrame:
    """Dense keys for a list whose size is bounded (a reference list)."""
    w = Window.partitionBy().orderBy("first_line")
    return firsts.withColumn(out, F.row_number().over(w).cast("int"))


def debt_type_dimension(feeds: Feeds) -> DataFrame:
    """One member per debt type id, named by its first row, keyed in file order.

    Names are kept exactly as delivered, so ids may share a name.
    """
    types = feeds.debt_types
    firsts = keep_first(types.withColumn("first_line", F.col("file_line")),
                        ["idNaturezadivida"], "file_line", ["nomnaturezadivida", "first_line"])
    numbered = _number_small_list(firsts, "id_natureza_sk")
    return numbered.select(
        "id_natureza_sk",
        F.col("idNaturezadivida").alias("id_natureza_nk"),
        F.col("nomnaturezadivida").alias("nome_natureza"))


def status_dimension(feeds: Feeds) -> DataFrame:
    """One member per status code, named by its first row, keyed in file order."""
    statuses = feeds.debt_statuses
    firsts = keep_first(statuses.withColumn("first_line", F.col("file_line")),
                        ["codSituacaoCDA"], "file_line", ["nomSituacaoCDA", "first_line"])
    numbered = _number_small_list(firsts, "id_situacao_sk")
    return numbered.select(
        "id_situacao_sk",
        F.col("codSituacaoCDA").alias("cod_situacao_nk"),
        F.col("nomSituacaoCDA").alias("nome_situacao"))


def debt_categories(feeds: Feeds) -> DataFrame:
    """Every debt type with its tax category."""
    return debt_type_dimension(feeds).select(
        "id_natureza_nk", "nome_natureza", tax_category(F.col("nome_natureza")).alias("categoria"))


def type_name_groups(feeds: Feeds) -> DataFrame:
    """Which type ids share one name, so merged report lines trace back to ids."""
    dim = debt_type_dimension(feeds)
    return (dim.groupBy("nome_natureza")
            .agg(F.array_sort(F.collect_set("id_natureza_nk")).alias("type_ids"))
            .withColumn("id_count", F.size("type_ids").cast("int")))


def debtor_master_records(feeds: Feeds) -> DataFrame:
    """One master record per person id: individuals before companies, then file order."""
    people = feeds.people.select(
        "idpessoa", F.lit("people").alias("origem"), "descNome", "numcpf",
        F.lit(None).cast("long").alias("numCNPJ"), "file_line", F.lit(0).alias("_rank"))
    companies = feeds.companies.select(
        "idpessoa", F.lit("companies").alias("origem"), "descNome",
        F.lit(None).cast("long").alias("numcpf"), "numCNPJ", "file_line", F.lit(1).alias("_rank"))
    both = people.unionByName(companies)
    return keep_first(both, ["idpessoa"], F.struct("_rank", "file_line"),
                      ["origem", "descNome", "numcpf", "numCNPJ", "file_line"])


def debtor_attributes(master: DataFrame, *others: str) -> DataFrame:
    """Name, document and person type of each master record, keyed by ``master_id``."""
    return master.select(
        *others,
        F.col("idpessoa").alias("master_id"),
        F.coalesce(F.col("descNome"), F.lit(UNKNOWN_DEBTOR_NAME)).alias("nome"),
        F.coalesce(F.col("numcpf"), F.col("numCNPJ")).cast("string").alias("documento"),
        F.when(F.col("numcpf").isNotNull(), "PF").otherwise("PJ").alias("tipo_pessoa"))


def debtor_dimension(feeds: Feeds, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """One member per person id linked to a certificate (a null id is a member too).

    Attributes come from the id's master record; an id without one is
    'Não Identificado', type PJ, with no document.  Keys follow the order of
    each id's first link line.
    """
    linked = feeds.debtor_links.groupBy("idPessoa").agg(F.min("file_line").alias("first_line"))
    attrs = debtor_attributes(debtor_master_records(feeds))
    joined = linked.join(attrs, linked["idPessoa"] == attrs["master_id"], "left")
    bounds, _ = line_bounds(feeds.debtor_links, rows_per_range=rows_per_range)
    numbered = dense_number(joined, "first_line", "id_devedor_sk", bounds=bounds, cast="int")
    return numbered.select(
        "id_devedor_sk",
        F.col("idPessoa").alias("id_pessoa_nk"),
        F.coalesce(F.col("nome"), F.lit(UNKNOWN_DEBTOR_NAME)).alias("nome"),
        F.col("documento"),
        F.coalesce(F.col("tipo_pessoa"), F.lit("PJ")).alias("tipo_pessoa"))


def parsed_debt_dates(feeds: Feeds) -> DataFrame:
    """Every debt row with its registration and status dates parsed."""
    return feeds.debts.select(
        "file_line", "numCDA",
        parse_date_text(F.col("datCadastramento")).alias("data_cadastro"),
        parse_date_text(F.col("DatSituacao")).alias("data_situacao"))


def debt_date_parsing(feeds: Feeds) -> DataFrame:
    """Parsed registration and status dates of every debt row, with the date key."""
    parsed = parsed_debt_dates(feeds)
    return parsed.withColumn("id_tempo_cadastro_sk", date_key(F.col("data_cadastro")))


def debt_date_span(feeds: Feeds) -> DataFrame:
    """``lo`` and ``hi``: the earliest and the latest valid date of all debt rows."""
    return parsed_debt_dates(feeds).agg(
        F.least(F.min("data_cadastro"), F.min("data_situacao")).alias("lo"),
        F.greatest(F.max("data_cadastro"), F.max("data_situacao")).alias("hi"))


def calendar_dimension(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """One row per day between the earliest and latest valid date, plus member -1."""
    return calendar_between(spark, debt_date_span(feeds))


def calendar_between(spark: SparkSession, span: DataFrame) -> DataFrame:
    """The calendar from ``lo`` to ``hi`` of a one-row frame; only member -1 when they are null.

    The days come from a single ``sequence``, bounded by the accepted year
    range (about 213,000 days).
    """
    days = (span.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d")))
    calendar = days.select(
        date_key(F.col("d")).alias("id_tempo_sk"),
        F.col("d").alias("data_completa"),
        F.year("d").cast("int").alias("ano"),
        F.quarter("d").cast("int").alias("trimestre"),
        F.month("d").cast("int").alias("mes"),
        F.date_format("d", "EEEE").alias("dia_da_semana"))
    unknown = spark.range(1).select(
        F.lit(UNKNOWN_DATE_KEY).cast("int").alias("id_tempo_sk"),
        F.lit(None).cast("date").alias("data_completa"),
        F.lit(-1).cast("int").alias("ano"),
        F.lit(-1).cast("int").alias("trimestre"),
        F.lit(-1).cast("int").alias("mes"),
        F.lit("Desconhecido").alias("dia_da_semana"))
    return unknown.unionByName(calendar)


#: Brute-force SQL (DuckDB) of the dimensions over the raw feeds.
DEBT_TYPE_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY file_line) AS INTEGER) AS id_natureza_sk,
       idNaturezadivida AS id_natureza_nk, nomnaturezadivida AS nome_natureza
FROM (SELECT *, row_number() OVER (PARTITION BY idNaturezadivida ORDER BY file_line) AS rn
      FROM debt_types) WHERE rn = 1"""

STATUS_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY file_line) AS INTEGER) AS id_situacao_sk,
       codSituacaoCDA AS cod_situacao_nk, nomSituacaoCDA AS nome_situacao
FROM (SELECT *, row_number() OVER (PARTITION BY codSituacaoCDA ORDER BY file_line) AS rn
      FROM debt_statuses) WHERE rn = 1"""

DEBTOR_MASTER_RECORDS_SQL = """
SELECT idpessoa, origem, descNome, numcpf, numCNPJ, file_line FROM (
  SELECT *, row_number() OVER (PARTITION BY idpessoa ORDER BY rk, file_line) AS rn FROM (
    SELECT idpessoa, 'people' AS origem, descNome, numcpf, CAST(NULL AS BIGINT) AS numCNPJ,
           file_line, 0 AS rk FROM people
    UNION ALL
    SELECT idpessoa, 'companies', descNome, CAST(NULL AS BIGINT), numCNPJ, file_line, 1
    FROM companies)) WHERE rn = 1"""

DEBTOR_DIMENSION_SQL = """
WITH master AS (""" + DEBTOR_MASTER_RECORDS_SQL + """),
linked AS (SELECT idPessoa, min(file_line) AS first_line FROM debtor_links GROUP BY idPessoa)
SELECT CAST(row_number() OVER (ORDER BY l.first_line) AS INTEGER) AS id_devedor_sk,
       l.idPessoa AS id_pessoa_nk, coalesce(m.descNome, 'Não Identificado') AS nome,
       CAST(coalesce(m.numcpf, m.numCNPJ) AS VARCHAR) AS documento,
       CASE WHEN m.numcpf IS NOT NULL THEN 'PF' ELSE 'PJ' END AS tipo_pessoa
FROM linked l LEFT JOIN master m ON l.idPessoa = m.idpessoa"""

_VALID_DATE_SQL = r"""CASE WHEN regexp_full_match(trim({c}),
    '\d{{4}}-\d{{2}}-\d{{2}}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
  AND year(try_strptime(substr(trim({c}), 1, 10), '%Y-%m-%d')) BETWEEN 1678 AND 2261
  THEN CAST(try_strptime(substr(trim({c}), 1, 10), '%Y-%m-%d') AS DATE) END"""

DEBT_DATE_PARSING_SQL = """
SELECT file_line, numCDA, data_cadastro, data_situacao,
       coalesce(CAST(strftime(data_cadastro, '%Y%m%d') AS INTEGER), -1) AS id_tempo_cadastro_sk
FROM (SELECT file_line, numCDA, """ + _VALID_DATE_SQL.format(c="datCadastramento") + """ AS data_cadastro,
             """ + _VALID_DATE_SQL.format(c="DatSituacao") + """ AS data_situacao FROM debts)"""

CALENDAR_DIMENSION_SQL = """
WITH d AS (""" + DEBT_DATE_PARSING_SQL + """),
span AS (SELECT least(min(data_cadastro), min(data_situacao)) AS lo,
                greatest(max(data_cadastro), max(data_situacao)) AS hi FROM d),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
         FROM span WHERE lo IS NOT NULL)
SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS id_tempo_sk, day AS data_completa,
       CAST(year(day) AS INTEGER) AS ano, CAST(quarter(day) AS INTEGER) AS trimestre,
       CAST(month(day) AS INTEGER) AS mes, dayname(day) AS dia_da_semana FROM days
UNION ALL
SELECT -1, NULL, -1, -1, -1, 'Desconhecido'"""

DEBT_CATEGORIES_SQL = """
WITH t AS (""" + DEBT_TYPE_DIMENSION_SQL + """)
SELECT id_natureza_nk, nome_natureza,
  CASE WHEN lower(nome_natureza) LIKE 'iptu%' THEN 'IPTU'
       WHEN lower(nome_natureza) LIKE 'iss%' THEN 'ISS'
       WHEN lower(nome_natureza) LIKE '%multa%' THEN 'Multas'
       WHEN lower(nome_natureza) LIKE 'itbi%' THEN 'ITBI'
       WHEN lower(nome_natureza) LIKE '%taxa%' THEN 'Taxas'
       ELSE 'Outros' END AS categoria
FROM t"""

TYPE_NAME_GROUPS_SQL = """
WITH t AS (""" + DEBT_TYPE_DIMENSION_SQL + """)
SELECT nome_natureza, list_sort(list(DISTINCT id_natureza_nk)) AS type_ids,
       CAST(count(DISTINCT id_natureza_nk) AS INTEGER) AS id_count
FROM t GROUP BY 1"""
