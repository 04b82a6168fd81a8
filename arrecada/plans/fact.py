"""The debt fact: every debt row times each of its scores and debtor links.

Co-debtors and repeated scores multiply a certificate's rows, and lines
delivered twice count twice.  Two forms are built:

* ``weighted_fact`` keeps one row per debt row (or per debt row and score
  value, or per debt row and debtor) with ``_w``, the number of fact rows it
  stands for.  Reports aggregate it with weights, so the fan-out is never
  materialised and a certificate with a huge number of links costs one row.
* ``debt_fact`` materialises the rows with their dense key ``id_divida_ativa``
  (1..n in the order of debt, score and link line).  The rows are sorted by
  many tasks, stored once and numbered by their place, so no window ever
  sorts the whole fact or a single hot key in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrecada.functions.dates import date_key, parse_date_text
from arrecada.functions.money import to_cents
from arrecada.operators.broadcast import bounded_broadcast
from arrecada.operators.numbering import ROWS_PER_RANGE, number_stored, replicate
from arrecada.plans.dimensions import (
    calendar_dimension, debt_type_dimension, debtor_dimension, status_dimension)
from arrecada.sources.feeds import Feeds

FACT_COLUMNS = ["id_divida_ativa", "num_cda_nk", "id_devedor_sk", "id_natureza_sk",
                "id_situacao_sk", "id_tempo_cadastro_sk", "ano_inscricao", "valor_saldo",
                "prob_recuperacao", "cod_fase_cobranca", "flag_saldo_negativo"]


@dataclass(frozen=True)
class Dimensions:
    """The dimensions the fact and the reports look keys up in."""

    types: DataFrame
    statuses: DataFrame
    debtors: DataFrame | None = None
    calendar: DataFrame | None = None


def build_dimensions(spark: SparkSession, feeds: Feeds, debtors: bool = False,
                     calendar: bool = False) -> Dimensions:
    """Type and status dimensions (broadcast after a size check) and, on request,
    the debtor and calendar dimensions."""
    types = bounded_broadcast(debt_type_dimension(feeds), feeds.debt_types)
    statuses = bounded_broadcast(status_dimension(feeds), feeds.debt_statuses)
    return Dimensions(
        types=types, statuses=statuses,
        debtors=debtor_dimension(feeds) if debtors else None,
        calendar=calendar_dimension(spark, feeds) if calendar else None)


def keyed_debts(feeds: Feeds, dims: Dimensions) -> DataFrame:
    """Debt rows with warehouse columns: surrogate keys, date key, cents, flag."""
    debts = feeds.debts
    keyed = (debts
             .join(dims.types.select("id_natureza_nk", "id_natureza_sk"),
                   debts["idNaturezaDivida"] == F.col("id_natureza_nk"), "left")
             .join(dims.statuses.select("cod_situacao_nk", "id_situacao_sk"),
                   debts["codSituacaoCDA"] == F.col("cod_situacao_nk"), "left"))
    return keyed.select(
        "numCDA", "file_line",
        F.col("anoInscricao").alias("ano_inscricao"),
        F.col("codFaseCobranca").alias("cod_fase_cobranca"),
        to_cents(F.col("ValSaldo")).alias("valor_saldo"),
        F.coalesce(F.col("ValSaldo") < 0, F.lit(False)).alias("flag_saldo_negativo"),
        "id_natureza_sk", "id_situacao_sk",
        date_key(parse_date_text(F.col("datCadastramento"))).alias("id_tempo_cadastro_sk"))


def certificate_feed_counts(feeds: Feeds) -> DataFrame:
    """Per certificate: its number of score rows and of link rows (one pass, one shuffle)."""
    scores = feeds.recovery_scores.select("numCDA", F.lit(1).alias("s"), F.lit(0).alias("l"))
    links = feeds.debtor_links.select("numCDA", F.lit(0).alias("s"), F.lit(1).alias("l"))
    return (scores.unionByName(links).groupBy("numCDA")
            .agg(F.sum("s").cast("long").alias("score_rows"),
                 F.sum("l").cast("long").alias("link_rows")))


def weighted_fact(feeds: Feeds, dims: Dimensions, by_score: bool = False,
                  by_debtor: bool = False) -> DataFrame:
    """Debt rows with ``_w``, the number of fact rows each stands for.

    With ``by_score`` a row is split per distinct score value of its
    certificate (``prob_recuperacao``); with ``by_debtor`` per linked person id
    (``idPessoa``, null for a certificate without links).  Summing ``_w`` over
    any grouping gives the fact's row count for that grouping.
    """
    debts = keyed_debts(feeds, dims)
    counts = certificate_feed_counts(feeds)
    rows = debts.join(counts, "numCDA", "left")
    if by_score:
        values = (feeds.recovery_scores.groupBy("numCDA", "probRecuperacao")
                  .agg(F.count(F.lit(1)).alias("_score_copies")))
        rows = rows.join(values, "numCDA", "left").withColumnRenamed(
            "probRecuperacao", "prob_recuperacao")
        score_weight = F.coalesce(F.col("_score_copies"), F.lit(1))
    else:
        score_weight = F.greatest(F.coalesce(F.col("score_rows"), F.lit(0)), F.lit(1))
    if by_debtor:
        people = (feeds.debtor_links.groupBy("numCDA", "idPessoa")
                  .agg(F.count(F.lit(1)).alias("_link_copies")))
        rows = rows.join(people, "numCDA", "left")
        link_weight = F.coalesce(F.col("_link_copies"), F.lit(1))
    else:
        link_weight = F.greatest(F.coalesce(F.col("link_rows"), F.lit(0)), F.lit(1))
    rows = rows.withColumn("_w", (score_weight * link_weight).cast("long"))
    return rows.drop("score_rows", "link_rows", "_score_copies", "_link_copies")


def with_debtor_key(rows: DataFrame, debtors: DataFrame) -> DataFrame:
    """Add ``id_devedor_sk`` for ``idPessoa``; a null id takes the null-id member, if any."""
    dim = debtors.select("id_pessoa_nk", "id_devedor_sk")
    joined = rows.join(dim, rows["idPessoa"].eqNullSafe(dim["id_pessoa_nk"]), "left")
    return joined.drop("id_pessoa_nk")


def _collapsed_lines(df: DataFrame, keep: list[str], copies: str) -> DataFrame:
    """One row per (numCDA, file_line) with the number of copies of that line."""
    return (df.groupBy("numCDA", "file_line")
            .agg(*[F.any_value(c).alias(c) for c in keep], F.count(F.lit(1)).alias(copies)))


#: A certificate with many score or link lines is joined in pieces of about so many.
LINES_PER_PIECE = 1_000_000
#: Certificates that hold less than one part in so many of a feed are not split.
SPLIT_CERTIFICATES = 5_000
#: Groups in which certificates are counted together, to rule most of them out.
CERTIFICATE_GROUPS = 65_536


def _split_certificates(feeds: Feeds, lines: int, lines_per_piece: int) -> DataFrame | None:
    """Certificates to join in pieces: ``_sp`` and ``_lp``, the pieces of their score and link lines.

    ``lines`` is the number of lines of the larger feed.  Few certificates can
    hold so large a part of it, so they are broadcast.  None if there are none.

    Groups of certificates are counted first, which moves a short list instead
    of every certificate.  Only those in a group with enough lines are counted.
    """
    least = max(lines_per_piece, lines // SPLIT_CERTIFICATES)
    if lines <= least:
        return None
    group = F.pmod(F.xxhash64("numCDA"), F.lit(CERTIFICATE_GROUPS))
    groups = set()
    for feed in (feeds.recovery_scores, feeds.debtor_links):
        large = feed.groupBy(group.alias("_group")).count().where(F.col("count") > least)
        groups.update(row["_group"] for row in large.collect())
    if not groups:
        return None
    feeds = feeds.replace(recovery_scores=feeds.recovery_scores.where(group.isin(groups)),
                          debtor_links=feeds.debtor_links.where(group.isin(groups)))
    pieces = lambda rows: F.when(F.col(rows) > least, F.ceil(F.col(rows) / lines_per_piece)).otherwise(1)
    split = certificate_feed_counts(feeds).where(F.greatest("score_rows", "link_rows") > least).select(
        "numCDA", pieces("score_rows").cast("long").alias("_sp"), pieces("link_rows").cast("long").alias("_lp"))
    return None if split.isEmpty() else F.broadcast(split)


def _in_pieces(rows: DataFrame, split: DataFrame, own: str | None = None, line: str | None = None) -> DataFrame:
    """``rows`` with the pieces ``_s_piece`` and ``_l_piece`` of their certificate that they meet.

    A score line is in one score piece and meets every link piece, and the
    other way round; a debt line meets every pair of them.
    """
    rows = rows.join(split, "numCDA", "left")
    for piece, of in (("_s_piece", "_sp"), ("_l_piece", "_lp")):
        count = F.coalesce(F.col(of), F.lit(1))
        rows = rows.withColumn(piece, F.pmod(F.xxhash64(line), count) if piece == own
                               else F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
    return rows.drop("_sp", "_lp")


#: Copies of one debt line handled by one block row of the fact build.
COPIES_PER_BLOCK = 100_000


def _has_many_copies(feed: DataFrame, least: int) -> bool:
    """Whether more than a tenth of a feed, and more than ``least`` rows, repeat other lines."""
    rows, lines = feed.agg(F.count(F.lit(1)), F.approx_count_distinct("file_line", 0.02)).first()
    return rows - lines > max(least, rows // 10)


def _lines(df: DataFrame, keep: list[str], copies: str, collapse: bool) -> DataFrame:
    """The lines of a feed with the number of copies each row stands for."""
    if collapse:
        return _collapsed_lines(df, keep, copies)
    return df.select("numCDA", "file_line", *keep, F.lit(1).cast("long").alias(copies))


def debt_fact(spark: SparkSession, feeds: Feeds, dims: Dimensions | None = None,
              rows_per_range: int = ROWS_PER_RANGE,
              copies_per_block: int = COPIES_PER_BLOCK,
              lines_per_piece: int = LINES_PER_PIECE) -> DataFrame:
    """The fact with its dense key ``id_divida_ativa``, stored in the work folder.

    Debt lines are joined to the scores and links of their certificate; a
    missing score or link counts as one empty line.  The rows are then sorted
    by debt, score and link line, written once, and numbered by their place.

    Where many lines are delivered again and again, copies are counted before
    the joins, and a line delivered more than ``copies_per_block`` times
    becomes several blocks of copies that adaptive execution can spread.

    A certificate with more than ``lines_per_piece`` score or link lines is
    joined piece by piece: its debt lines are repeated for each pair of a score
    and a link piece, so its rows are spread over many tasks as well.
    """
    if dims is None or dims.debtors is None:
        dims = build_dimensions(spark, feeds, debtors=True)
    split = _split_certificates(
        feeds, max(feeds.recovery_scores.count(), feeds.debtor_links.count()), lines_per_piece)
    copied = _has_many_copies(feeds.debts, copies_per_block)
    lines = _lines(
        keyed_debts(feeds, dims),
        ["ano_inscricao", "cod_fase_cobranca", "valor_saldo", "flag_saldo_negativo",
         "id_natureza_sk", "id_situacao_sk", "id_tempo_cadastro_sk"], "_c", copied)
    place = ["file_line", "_s_line", "_l_line"]
    if copied:
        blocks = F.ceil(F.col("_c") / F.lit(copies_per_block)).cast("long")
        lines = lines.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        lines = lines.withColumn("_c", F.least(
            F.lit(copies_per_block).cast("long"), F.col("_c") - F.col("_block") * copies_per_block))
        place.append("_block")

    scores = _lines(feeds.recovery_scores, ["probRecuperacao"], "_cs", split is not None)
    links = with_debtor_key(_lines(feeds.debtor_links, ["idPessoa"], "_cl", split is not None), dims.debtors)
    scores = scores.select("numCDA", F.col("file_line").alias("_s_line"), "probRecuperacao", "_cs")
    links = links.select("numCDA", F.col("file_line").alias("_l_line"), "id_devedor_sk", "_cl")
    keys = ["numCDA"]
    if split is not None:
        totals = certificate_feed_counts(feeds).join(split, "numCDA", "left_semi")
        lines = _in_pieces(lines.join(F.broadcast(totals), "numCDA", "left"), split)
        scores = _in_pieces(scores, split, "_s_piece", "_s_line")
        links = _in_pieces(links, split, "_l_piece", "_l_line")
        keys += ["_s_piece", "_l_piece"]
    rows = lines.join(scores, keys, "left").join(links, keys, "left")
    if split is not None:  # a piece can be empty, but not all pieces of a certificate with lines
        has = lambda count, line: (F.coalesce(F.col(count), F.lit(0)) == 0) | F.col(line).isNotNull()
        rows = rows.where(has("score_rows", "_s_line") & has("link_rows", "_l_line"))
    if copied or split is not None:
        copies = F.col("_c") * F.coalesce(F.col("_cs"), F.lit(1)) * F.coalesce(F.col("_cl"), F.lit(1))
        rows = replicate(rows.withColumn("_n", copies), "_n", "_copy")
        place.append("_copy")

    null_member = dims.debtors.where(F.col("id_pessoa_nk").isNull()).select(
        F.max("id_devedor_sk")).scalar()
    debtor_key = F.when(F.col("_l_line").isNull(), null_member).otherwise(F.col("id_devedor_sk"))
    rows = rows.select(
        *place,
        F.col("numCDA").alias("num_cda_nk"),
        debtor_key.cast("int").alias("id_devedor_sk"),
        F.col("id_natureza_sk").cast("int"),
        F.col("id_situacao_sk").cast("int"),
        F.col("id_tempo_cadastro_sk").cast("int"),
        F.col("ano_inscricao").cast("int"),
        F.col("valor_saldo"),
        F.col("probRecuperacao").alias("prob_recuperacao"),
        F.col("cod_fase_cobranca").cast("int"),
        F.col("flag_saldo_negativo"))
    return number_stored(rows, place, "id_divida_ativa", rows_per_range).select(*FACT_COLUMNS)


#: Brute-force SQL (DuckDB dialect) for the star schema over the raw feeds
#: registered as views under their names.  It defines the dimensions and the
#: fact by brute force (global windows, materialised joins) and is the common
#: prefix of the brute-force SQL of the reports.
WAREHOUSE_CTES_SQL = r"""
WITH
tdim AS (
  SELECT CAST(row_number() OVER (ORDER BY file_line) AS INTEGER) AS id_natureza_sk,
         idNaturezadivida AS id_natureza_nk, nomnaturezadivida AS nome_natureza
  FROM (SELECT *, row_number() OVER (PARTITION BY idNaturezadivida ORDER BY file_line) AS rn
        FROM debt_types) WHERE rn = 1),
sdim AS (
  SELECT CAST(row_number() OVER (ORDER BY file_line) AS INTEGER) AS id_situacao_sk,
         codSituacaoCDA AS cod_situacao_nk, nomSituacaoCDA AS nome_situacao
  FROM (SELECT *, row_number() OVER (PARTITION BY codSituacaoCDA ORDER BY file_line) AS rn
        FROM debt_statuses) WHERE rn = 1),
master AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY idpessoa ORDER BY rk, file_line) AS rn FROM (
      SELECT idpessoa, 'people' AS origem, descNome, numcpf, CAST(NULL AS BIGINT) AS numCNPJ,
             file_line, 0 AS rk FROM people
      UNION ALL
      SELECT idpessoa, 'companies', descNome, CAST(NULL AS BIGINT), numCNPJ, file_line, 1
      FROM companies)) WHERE rn = 1),
linked AS (SELECT idPessoa, min(file_line) AS first_line FROM debtor_links GROUP BY idPessoa),
ddim AS (
  SELECT CAST(row_number() OVER (ORDER BY l.first_line) AS INTEGER) AS id_devedor_sk,
         l.idPessoa AS id_pessoa_nk,
         coalesce(m.descNome, 'Não Identificado') AS nome,
         CAST(coalesce(m.numcpf, m.numCNPJ) AS VARCHAR) AS documento,
         CASE WHEN m.numcpf IS NOT NULL THEN 'PF' ELSE 'PJ' END AS tipo_pessoa
  FROM linked l LEFT JOIN master m ON l.idPessoa = m.idpessoa),
pdebts AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(datCadastramento),
              '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
          AND year(try_strptime(substr(trim(datCadastramento), 1, 10), '%Y-%m-%d')) BETWEEN 1678 AND 2261
         THEN CAST(try_strptime(substr(trim(datCadastramento), 1, 10), '%Y-%m-%d') AS DATE) END AS data_cadastro,
    CASE WHEN regexp_full_match(trim(DatSituacao),
              '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
          AND year(try_strptime(substr(trim(DatSituacao), 1, 10), '%Y-%m-%d')) BETWEEN 1678 AND 2261
         THEN CAST(try_strptime(substr(trim(DatSituacao), 1, 10), '%Y-%m-%d') AS DATE) END AS data_situacao
  FROM debts),
fact AS (
  SELECT row_number() OVER (ORDER BY d.file_line, s.file_line, l.file_line) AS id_divida_ativa,
    d.numCDA AS num_cda_nk,
    CASE WHEN l.numCDA IS NULL OR l.idPessoa IS NULL
         THEN (SELECT max(id_devedor_sk) FROM ddim WHERE id_pessoa_nk IS NULL)
         ELSE dd.id_devedor_sk END AS id_devedor_sk,
    t.id_natureza_sk, st.id_situacao_sk,
    coalesce(CAST(strftime(d.data_cadastro, '%Y%m%d') AS INTEGER), -1) AS id_tempo_cadastro_sk,
    d.anoInscricao AS ano_inscricao,
    CAST(CAST(d.ValSaldo AS VARCHAR) AS DECIMAL(18,2)) AS valor_saldo,
    s.probRecuperacao AS prob_recuperacao,
    d.codFaseCobranca AS cod_fase_cobranca,
    coalesce(d.ValSaldo < 0, false) AS flag_saldo_negativo
  FROM pdebts d
  LEFT JOIN recovery_scores s ON s.numCDA = d.numCDA
  LEFT JOIN debtor_links l ON l.numCDA = d.numCDA
  LEFT JOIN ddim dd ON dd.id_pessoa_nk = l.idPessoa
  LEFT JOIN tdim t ON t.id_natureza_nk = d.idNaturezaDivida
  LEFT JOIN sdim st ON st.cod_situacao_nk = d.codSituacaoCDA),
categorised AS (
  SELECT f.*, t.nome_natureza,
    CASE WHEN lower(t.nome_natureza) LIKE 'iptu%' THEN 'IPTU'
         WHEN lower(t.nome_natureza) LIKE 'iss%' THEN 'ISS'
         WHEN lower(t.nome_natureza) LIKE '%multa%' THEN 'Multas'
         WHEN lower(t.nome_natureza) LIKE 'itbi%' THEN 'ITBI'
         WHEN lower(t.nome_natureza) LIKE '%taxa%' THEN 'Taxas'
         ELSE 'Outros' END AS categoria
  FROM fact f JOIN tdim t ON f.id_natureza_sk = t.id_natureza_sk)
"""

#: Brute-force SQL of the debt fact.
DEBT_FACT_SQL = WAREHOUSE_CTES_SQL + "SELECT * FROM fact"
