"""Summary reports over the debt fact.

Every report aggregates ``weighted_fact`` rows: a debt row carries ``_w``, the
number of fact rows it stands for, so counts are sums of ``_w`` and balances
are exact sums of ``valor_saldo * _w``.  Co-debtors and repeated scores
therefore count a certificate again, exactly as the fact does, without the
fact being materialised.  Small dimensions are broadcast after a size check;
names are compared exactly, so ids sharing a name merge into one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrecada.functions.categories import (
    STATUS_CANCELLED, STATUS_IN_COLLECTION, STATUS_PAID, tax_category)
from arrecada.functions.money import exact_sum, magnitude_band, python_round2, weighted_amount
from arrecada.plans.fact import WAREHOUSE_CTES_SQL, Dimensions, build_dimensions, weighted_fact
from arrecada.sources.feeds import Feeds

#: Age of a certificate is counted from this year, so reports are repeatable.
AS_OF_YEAR = 2026


def _rows() -> F.Column:
    return F.sum("_w").cast("long")


def _saldo() -> F.Column:
    return exact_sum(weighted_amount(F.col("valor_saldo"), F.col("_w")))


def typed_rows(spark: SparkSession, feeds: Feeds, dims: Dimensions | None = None,
               **weighting: bool) -> DataFrame:
    """Weighted fact rows with a known type, carrying ``nome_natureza`` and ``categoria``."""
    dims = dims or build_dimensions(spark, feeds)
    rows = weighted_fact(feeds, dims, **weighting)
    names = dims.types.select("id_natureza_sk", "nome_natureza")
    return (rows.join(names, "id_natureza_sk")
            .withColumn("categoria", tax_category(F.col("nome_natureza"))))


def status_rows(spark: SparkSession, feeds: Feeds, dims: Dimensions | None = None,
                **weighting: bool) -> DataFrame:
    """Weighted fact rows with a known status, carrying ``nome_situacao``."""
    dims = dims or build_dimensions(spark, feeds)
    rows = weighted_fact(feeds, dims, **weighting)
    return rows.join(dims.statuses.select("id_situacao_sk", "nome_situacao"), "id_situacao_sk")


def count_by_debt_type(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Fact rows per debt type name, largest first."""
    return (typed_rows(spark, feeds).groupBy(F.col("nome_natureza").alias("name"))
            .agg(_rows().alias("Quantidade"))
            .orderBy(F.desc("Quantidade"), F.asc_nulls_last("name")))


def balance_by_debt_type(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Net balance per debt type name, negatives included, largest first (null first)."""
    return (typed_rows(spark, feeds).groupBy(F.col("nome_natureza").alias("name"))
            .agg(_saldo().alias("Saldo"))
            .orderBy(F.desc_nulls_first("Saldo"), F.asc_nulls_last("name")))


def enrolments_by_year(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Fact rows per enrolment year, every fact row counted, in year order."""
    rows = weighted_fact(feeds, build_dimensions(spark, feeds))
    return (rows.groupBy(F.col("ano_inscricao").alias("ano")).agg(_rows().alias("Quantidade"))
            .orderBy("ano"))


def year_over_year_enrolments(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Enrolments per year beside the previous calendar year's count and the change."""
    years = enrolments_by_year(spark, feeds).select("ano", F.col("Quantidade").alias("quantidade"))
    previous = years.select((F.col("ano") + 1).alias("ano"),
                            F.col("quantidade").alias("quantidade_anterior"))
    joined = years.join(previous, "ano", "left")
    change = ((F.col("quantidade") - F.col("quantidade_anterior")).cast("double")
              * 100.0 / F.col("quantidade_anterior").cast("double"))
    return joined.select("ano", "quantidade", "quantidade_anterior",
                         change.alias("variacao_pct")).orderBy("ano")


def enrolments_by_year_and_type(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Fact rows and net balance per enrolment year and debt type name."""
    return (typed_rows(spark, feeds).groupBy("ano_inscricao", "nome_natureza")
            .agg(_rows().alias("quantidade"), _saldo().alias("saldo")))


def status_distribution(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Per type name, the share of its rows in collection, cancelled and paid.

    Only rows with a known type and status count.  Shares are rounded to two
    decimals as Python's ``round`` does; other statuses count only in the total.
    """
    dims = build_dimensions(spark, feeds)
    rows = typed_rows(spark, feeds, dims).join(
        dims.statuses.select("id_situacao_sk", "nome_situacao"), "id_situacao_sk")
    total = F.sum("_w")

    def share(status: str) -> F.Column:
        hits = F.sum(F.when(F.col("nome_situacao") == status, F.col("_w")).otherwise(0))
        return python_round2(hits.cast("double") / total.cast("double") * 100.0)

    return rows.groupBy(F.col("nome_natureza").alias("name")).agg(
        share(STATUS_IN_COLLECTION).alias("Em cobranca"),
        share(STATUS_CANCELLED).alias("Cancelada"),
        share(STATUS_PAID).alias("Quitada"))


def status_distribution_by_year(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Per enrolment year, the unrounded percentage of rows in collection, cancelled, paid."""
    rows = status_rows(spark, feeds)
    total = F.sum("_w")

    def share(status: str) -> F.Column:
        hits = F.sum(F.when(F.col("nome_situacao") == status, F.col("_w")).otherwise(0))
        return 100.0 * hits.cast("double") / total.cast("double")

    return rows.groupBy("ano_inscricao").agg(
        total.cast("long").alias("total"),
        share(STATUS_IN_COLLECTION).alias("em_cobranca"),
        share(STATUS_CANCELLED).alias("cancelada"),
        share(STATUS_PAID).alias("quitada"))


def balance_by_status(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Fact rows and net balance per status name (look-alike names stay apart)."""
    return (status_rows(spark, feeds).groupBy("nome_situacao")
            .agg(_rows().alias("quantidade"), _saldo().alias("saldo")))


def type_status_counts(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Fact rows and balance per pair of type name and status name."""
    dims = build_dimensions(spark, feeds)
    rows = typed_rows(spark, feeds, dims).join(
        dims.statuses.select("id_situacao_sk", "nome_situacao"), "id_situacao_sk")
    return (rows.groupBy("nome_natureza", "nome_situacao")
            .agg(_rows().alias("quantidade"), _saldo().alias("saldo")))


def balance_by_category(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Fact rows, net balance and positive balance per tax category."""
    rows = typed_rows(spark, feeds)
    positive = weighted_amount(F.when(F.col("valor_saldo") > 0, F.col("valor_saldo")), F.col("_w"))
    return rows.groupBy("categoria").agg(
        _rows().alias("quantidade"), _saldo().alias("saldo"),
        F.coalesce(exact_sum(positive), F.lit(0).cast("decimal(28,2)")).alias("saldo_positivo"))


def balance_by_category_and_age(spark: SparkSession, feeds: Feeds,
                                 as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Fact rows and net balance per tax category and certificate age in years."""
    rows = typed_rows(spark, feeds).withColumn(
        "idade", (F.lit(as_of_year) - F.col("ano_inscricao")).cast("int"))
    return rows.groupBy("categoria", "idade").agg(_rows().alias("quantidade"),
                                                  _saldo().alias("saldo"))


def negative_balance_by_type(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Per type name, fact rows flagged negative (before rounding) and their balance."""
    rows = typed_rows(spark, feeds).where(F.col("flag_saldo_negativo"))
    return rows.groupBy("nome_natureza").agg(_rows().alias("quantidade"), _saldo().alias("saldo"))


def collection_phase_summary(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Fact rows and net balance per collection phase code (null is one group)."""
    rows = weighted_fact(feeds, build_dimensions(spark, feeds))
    return rows.groupBy("cod_fase_cobranca").agg(_rows().alias("quantidade"),
                                                 _saldo().alias("saldo"))


def balance_size_bands(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Positive balances per order of magnitude: 10^band <= balance < 10^(band+1)."""
    rows = weighted_fact(feeds, build_dimensions(spark, feeds)).where(F.col("valor_saldo") > 0)
    return (rows.groupBy(magnitude_band(F.col("valor_saldo")).alias("band"))
            .agg(_rows().alias("quantidade"), _saldo().alias("saldo")))


def _score_band(score: F.Column) -> F.Column:
    """Tenth of the score, 0 to 9; null for a null score."""
    band = F.least(F.greatest(F.floor(score * 10.0), F.lit(0)), F.lit(9)).cast("int")
    return F.when(score.isNotNull(), band)


def recovery_score_bands(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Fact rows and net balance per tenth of the recovery score (null is one group)."""
    rows = weighted_fact(feeds, build_dimensions(spark, feeds), by_score=True)
    return (rows.groupBy(_score_band(F.col("prob_recuperacao")).alias("faixa"))
            .agg(_rows().alias("quantidade"), _saldo().alias("saldo")))


def recovery_score_calibration(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Per score tenth: rows, mean score and the share of rows already paid."""
    dims = build_dimensions(spark, feeds)
    rows = (weighted_fact(feeds, dims, by_score=True)
            .where(F.col("prob_recuperacao").isNotNull())
            .join(dims.statuses.select("id_situacao_sk", "nome_situacao"), "id_situacao_sk", "left"))
    paid = F.sum(F.when(F.col("nome_situacao") == STATUS_PAID, F.col("_w")).otherwise(0))
    return rows.groupBy(_score_band(F.col("prob_recuperacao")).alias("faixa")).agg(
        _rows().alias("quantidade"),
        (F.sum(F.col("prob_recuperacao") * F.col("_w")) / F.sum("_w")).alias("score_medio"),
        (100.0 * paid.cast("double") / F.sum("_w").cast("double")).alias("taxa_paga"))


def expected_recovery_by_type(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Per type name: positive balance with a score, and balance times score."""
    rows = (typed_rows(spark, feeds, by_score=True)
            .where((F.col("valor_saldo") > 0) & F.col("prob_recuperacao").isNotNull()))
    expected = F.sum(F.col("valor_saldo").cast("double") * F.col("prob_recuperacao") * F.col("_w"))
    return rows.groupBy("nome_natureza").agg(_saldo().alias("saldo"),
                                             expected.alias("recuperacao_esperada"))


def recovery_by_collection_phase(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Positive balance and expected recovery per collection phase and tax category.

    ``saldo_com_score`` is the part of the balance whose rows have a score, and
    ``recuperacao_esperada`` that part times its scores.
    """
    rows = typed_rows(spark, feeds, by_score=True).where(F.col("valor_saldo") > 0)
    score = F.col("prob_recuperacao")
    scored = F.when(score.isNotNull(), weighted_amount(F.col("valor_saldo"), F.col("_w")))
    return rows.groupBy("cod_fase_cobranca", "categoria").agg(
        _rows().alias("quantidade"), _saldo().alias("saldo"),
        F.coalesce(exact_sum(scored), F.lit(0).cast("decimal(28,2)")).alias("saldo_com_score"),
        F.sum(F.col("valor_saldo").cast("double") * score * F.col("_w")).alias("recuperacao_esperada"))


def registrations_by_month(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Fact rows and balance per registration month; unknown dates are (-1, -1)."""
    dims = build_dimensions(spark, feeds, calendar=True)
    rows = weighted_fact(feeds, dims)
    months = dims.calendar.select("id_tempo_sk", "ano", "mes")
    joined = rows.join(F.broadcast(months), rows["id_tempo_cadastro_sk"] == months["id_tempo_sk"])
    return joined.groupBy("ano", "mes").agg(_rows().alias("quantidade"), _saldo().alias("saldo"))


def registrations_by_weekday(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Fact rows per weekday of registration ('Desconhecido' for unknown dates)."""
    dims = build_dimensions(spark, feeds, calendar=True)
    rows = weighted_fact(feeds, dims)
    days = dims.calendar.select("id_tempo_sk", "dia_da_semana")
    joined = rows.join(F.broadcast(days), rows["id_tempo_cadastro_sk"] == days["id_tempo_sk"])
    return joined.groupBy("dia_da_semana").agg(_rows().alias("quantidade"))


# The calendar is broadcast without a count: its size is bounded by the accepted
# year range (1678-2261, about 213,000 days), whatever the data.

COUNT_BY_DEBT_TYPE_SQL = WAREHOUSE_CTES_SQL + """
SELECT nome_natureza AS name, count(*) AS "Quantidade" FROM categorised
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST"""

BALANCE_BY_DEBT_TYPE_SQL = WAREHOUSE_CTES_SQL + """
SELECT nome_natureza AS name, CAST(sum(valor_saldo) AS DECIMAL(28,2)) AS "Saldo" FROM categorised
GROUP BY 1 ORDER BY 2 DESC NULLS FIRST, 1 ASC NULLS LAST"""

ENROLMENTS_BY_YEAR_SQL = WAREHOUSE_CTES_SQL + """
SELECT ano_inscricao AS ano, count(*) AS "Quantidade" FROM fact GROUP BY 1 ORDER BY 1"""

YEAR_OVER_YEAR_ENROLMENTS_SQL = WAREHOUSE_CTES_SQL + """,
y AS (SELECT ano_inscricao AS ano, count(*) AS quantidade FROM fact GROUP BY 1)
SELECT y.ano, y.quantidade, p.quantidade AS quantidade_anterior,
       CAST(y.quantidade - p.quantidade AS DOUBLE) * 100.0 / p.quantidade AS variacao_pct
FROM y LEFT JOIN y p ON p.ano = y.ano - 1 ORDER BY 1"""

ENROLMENTS_BY_YEAR_AND_TYPE_SQL = WAREHOUSE_CTES_SQL + """
SELECT ano_inscricao, nome_natureza, count(*) AS quantidade,
       CAST(sum(valor_saldo) AS DECIMAL(28,2)) AS saldo
FROM categorised GROUP BY 1, 2"""

STATUS_DISTRIBUTION_BY_YEAR_SQL = WAREHOUSE_CTES_SQL + """
SELECT f.ano_inscricao, count(*) AS total,
  100.0 * count(*) FILTER (WHERE s.nome_situacao = 'Cobrança') / count(*) AS em_cobranca,
  100.0 * count(*) FILTER (WHERE s.nome_situacao = 'Cancelada') / count(*) AS cancelada,
  100.0 * count(*) FILTER (WHERE s.nome_situacao = 'Paga') / count(*) AS quitada
FROM fact f JOIN sdim s ON f.id_situacao_sk = s.id_situacao_sk GROUP BY 1"""

BALANCE_BY_STATUS_SQL = WAREHOUSE_CTES_SQL + """
SELECT s.nome_situacao, count(*) AS quantidade, CAST(sum(f.valor_saldo) AS DECIMAL(28,2)) AS saldo
FROM fact f JOIN sdim s ON f.id_situacao_sk = s.id_situacao_sk GROUP BY 1"""

TYPE_STATUS_COUNTS_SQL = WAREHOUSE_CTES_SQL + """
SELECT c.nome_natureza, s.nome_situacao, count(*) AS quantidade,
       CAST(sum(c.valor_saldo) AS DECIMAL(28,2)) AS saldo
FROM categorised c JOIN sdim s ON c.id_situacao_sk = s.id_situacao_sk GROUP BY 1, 2"""

BALANCE_BY_CATEGORY_SQL = WAREHOUSE_CTES_SQL + """
SELECT categoria, count(*) AS quantidade, CAST(sum(valor_saldo) AS DECIMAL(28,2)) AS saldo,
       CAST(coalesce(sum(valor_saldo) FILTER (WHERE valor_saldo > 0), 0) AS DECIMAL(28,2))
         AS saldo_positivo
FROM categorised GROUP BY 1"""

BALANCE_BY_CATEGORY_AND_AGE_SQL = WAREHOUSE_CTES_SQL + """
SELECT categoria, CAST(2026 - ano_inscricao AS INTEGER) AS idade, count(*) AS quantidade,
       CAST(sum(valor_saldo) AS DECIMAL(28,2)) AS saldo
FROM categorised GROUP BY 1, 2"""

NEGATIVE_BALANCE_BY_TYPE_SQL = WAREHOUSE_CTES_SQL + """
SELECT nome_natureza, count(*) AS quantidade, CAST(sum(valor_saldo) AS DECIMAL(28,2)) AS saldo
FROM categorised WHERE flag_saldo_negativo GROUP BY 1"""

COLLECTION_PHASE_SUMMARY_SQL = WAREHOUSE_CTES_SQL + """
SELECT cod_fase_cobranca, count(*) AS quantidade, CAST(sum(valor_saldo) AS DECIMAL(28,2)) AS saldo
FROM fact GROUP BY 1"""

BALANCE_SIZE_BANDS_SQL = WAREHOUSE_CTES_SQL + """
SELECT CAST(length(CAST(CAST(valor_saldo * 100 AS DECIMAL(38,0)) AS VARCHAR)) - 3 AS INTEGER) AS band,
       count(*) AS quantidade, CAST(sum(valor_saldo) AS DECIMAL(28,2)) AS saldo
FROM fact WHERE valor_saldo > 0 GROUP BY 1"""

RECOVERY_SCORE_BANDS_SQL = WAREHOUSE_CTES_SQL + """
SELECT CASE WHEN prob_recuperacao IS NOT NULL
            THEN CAST(least(greatest(floor(prob_recuperacao * 10.0), 0), 9) AS INTEGER) END AS faixa,
       count(*) AS quantidade, CAST(sum(valor_saldo) AS DECIMAL(28,2)) AS saldo
FROM fact GROUP BY 1"""

RECOVERY_SCORE_CALIBRATION_SQL = WAREHOUSE_CTES_SQL + """
SELECT CAST(least(greatest(floor(f.prob_recuperacao * 10.0), 0), 9) AS INTEGER) AS faixa,
       count(*) AS quantidade, avg(f.prob_recuperacao) AS score_medio,
       100.0 * count(*) FILTER (WHERE s.nome_situacao = 'Paga') / count(*) AS taxa_paga
FROM fact f LEFT JOIN sdim s ON f.id_situacao_sk = s.id_situacao_sk
WHERE f.prob_recuperacao IS NOT NULL GROUP BY 1"""

EXPECTED_RECOVERY_BY_TYPE_SQL = WAREHOUSE_CTES_SQL + """
SELECT nome_natureza, CAST(sum(valor_saldo) AS DECIMAL(28,2)) AS saldo,
       sum(CAST(valor_saldo AS DOUBLE) * prob_recuperacao) AS recuperacao_esperada
FROM categorised WHERE valor_saldo > 0 AND prob_recuperacao IS NOT NULL GROUP BY 1"""

RECOVERY_BY_COLLECTION_PHASE_SQL = WAREHOUSE_CTES_SQL + """
SELECT cod_fase_cobranca, categoria, count(*) AS quantidade,
       CAST(sum(valor_saldo) AS DECIMAL(28,2)) AS saldo,
       CAST(coalesce(sum(valor_saldo) FILTER (WHERE prob_recuperacao IS NOT NULL), 0) AS DECIMAL(28,2))
         AS saldo_com_score,
       sum(CAST(valor_saldo AS DOUBLE) * prob_recuperacao) AS recuperacao_esperada
FROM categorised WHERE valor_saldo > 0 GROUP BY 1, 2"""

_CALENDAR_JOIN_SQL = """,
cal AS (SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS id_tempo_sk, year(day) AS ano,
               month(day) AS mes, dayname(day) AS dia_da_semana
        FROM (SELECT DISTINCT data_cadastro AS day FROM pdebts WHERE data_cadastro IS NOT NULL)
        UNION ALL SELECT -1, -1, -1, 'Desconhecido')"""

REGISTRATIONS_BY_MONTH_SQL = WAREHOUSE_CTES_SQL + _CALENDAR_JOIN_SQL + """
SELECT CAST(c.ano AS INTEGER) AS ano, CAST(c.mes AS INTEGER) AS mes, count(*) AS quantidade,
       CAST(sum(f.valor_saldo) AS DECIMAL(28,2)) AS saldo
FROM fact f JOIN cal c ON f.id_tempo_cadastro_sk = c.id_tempo_sk GROUP BY 1, 2"""

REGISTRATIONS_BY_WEEKDAY_SQL = WAREHOUSE_CTES_SQL + _CALENDAR_JOIN_SQL + """
SELECT c.dia_da_semana, count(*) AS quantidade
FROM fact f JOIN cal c ON f.id_tempo_cadastro_sk = c.id_tempo_sk GROUP BY 1"""
