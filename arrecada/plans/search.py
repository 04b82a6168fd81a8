"""Debt search with filters, sort and paging, and debtor lookups.

Search rows are fact rows joined to a known type and status.  Filters on
debt columns are applied to the debt scan (Catalyst pushes them into the
Parquet reader), the type-name filter to the small type dimension, and only
then is each debt row joined to its scores and repeated once per link row.
The page is a top-k (``offset + limit`` rows kept per task), never a full sort.
Ties are broken by the fact key order: debt line, score line, link line.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrecada.functions.categories import UNKNOWN_DEBTOR_NAME
from arrecada.operators.numbering import replicate
from arrecada.plans.dimensions import debtor_attributes, debtor_master_records
from arrecada.plans.fact import WAREHOUSE_CTES_SQL, build_dimensions, keyed_debts
from arrecada.plans.reports import AS_OF_YEAR
from arrecada.sources.feeds import Feeds

MAX_PAGE = 500
#: No balance of the warehouse's money type reaches this.
BEYOND_BALANCES = Decimal(10) ** 16
SORT_KEYS = {"ano": "ano_inscricao", "valor": "valor_saldo"}

#: An example certificate number used by the single-certificate jobs.
EXAMPLE_CERTIFICATE = 1000000000004


def balance_limit(value: float | int | str | Decimal, rounding: str) -> Decimal:
    """A balance bound in cents, rounded so that the same balances lie within it.

    ``rounding`` is ``ROUND_CEILING`` for a lower bound and ``ROUND_FLOOR`` for
    an upper one.  Bounds beyond every balance stay beyond it.
    """
    try:
        exact = min(max(Decimal(str(value)), -BEYOND_BALANCES), BEYOND_BALANCES)
        return exact.quantize(Decimal("0.01"), rounding)
    except InvalidOperation as exc:
        raise ValueError(f"minSaldo and maxSaldo must be numbers: {value!r}") from exc


def balance_bound(value: float | int | str | Decimal, rounding: str) -> Column:
    """``balance_limit`` as a literal to compare balances with."""
    return F.lit(balance_limit(value, rounding))


def check_page(sort_by: str, sort_order: str, limit: int, offset: int) -> None:
    """Raise ``ValueError`` naming the argument that a search does not accept."""
    if sort_by not in SORT_KEYS:
        raise ValueError(f"sort_by must be one of {', '.join(SORT_KEYS)}")
    if sort_order not in ("asc", "desc"):
        raise ValueError("sort_order must be 'asc' or 'desc'")
    if not 0 < limit <= MAX_PAGE:
        raise ValueError(f"limit must be in 1..{MAX_PAGE}")
    if offset < 0:
        raise ValueError("offset must be >= 0")


def like_pattern(text: str) -> str:
    """A case-insensitive substring pattern; '%' and '_' stay wildcards.

    A backslash before an ordinary character is dropped, as SQL engines that
    ignore such escapes would; an escaped wildcard or backslash is kept.
    """
    out, i = [], 0
    while i < len(text):
        ch = text[i]
        if ch == "\\" and i + 1 < len(text):
            nxt = text[i + 1]
            out.append("\\" + nxt if nxt in "%_\\" else nxt)
            i += 2
            continue
        out.append("\\\\" if ch == "\\" else ch)
        i += 1
    return "%" + "".join(out) + "%"


def search_debts(spark: SparkSession, feeds: Feeds, numCDA: str | int | None = None,
                 minSaldo=None, maxSaldo=None, minAno: int | None = None,
                 maxAno: int | None = None, natureza: str | None = None,
                 sort_by: str = "ano", sort_order: str = "desc", limit: int = 100,
                 offset: int = 0, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """One page of debts matching every given filter.

    Empty ``numCDA`` or ``natureza`` means no filter; 0 is a real bound.
    ``natureza`` matches type names containing it, ignoring case but not
    accents.  Descending order puts unknown balances first, ascending last.
    """
    check_page(sort_by, sort_order, limit, offset)

    dims = build_dimensions(spark, feeds)
    debts = keyed_debts(feeds, dims)
    if numCDA is not None and str(numCDA) != "":
        try:
            number = int(str(numCDA))
        except ValueError as exc:
            raise ValueError(f"numCDA must be a whole number: {numCDA!r}") from exc
        debts = debts.where(F.col("numCDA") == F.lit(number))
    if minSaldo is not None:
        debts = debts.where(F.col("valor_saldo") >= balance_bound(minSaldo, ROUND_CEILING))
    if maxSaldo is not None:
        debts = debts.where(F.col("valor_saldo") <= balance_bound(maxSaldo, ROUND_FLOOR))
    if minAno is not None:
        debts = debts.where(F.col("ano_inscricao") >= F.lit(int(minAno)))
    if maxAno is not None:
        debts = debts.where(F.col("ano_inscricao") <= F.lit(int(maxAno)))
    types = dims.types.select("id_natureza_sk", "id_natureza_nk", "nome_natureza")
    if natureza:
        types = types.where(F.col("nome_natureza").ilike(like_pattern(natureza)))

    statuses = dims.statuses.select("id_situacao_sk", "cod_situacao_nk")
    scores = feeds.recovery_scores.select(
        "numCDA", F.col("file_line").alias("_s_line"), "probRecuperacao")
    links = feeds.debtor_links.groupBy("numCDA").agg(F.count(F.lit(1)).alias("_links"))
    key = F.col(SORT_KEYS[sort_by])
    primary = key.desc_nulls_first() if sort_order == "desc" else key.asc_nulls_last()
    # Every debt row gives at least one result row, so the page lies within the
    # results of the first ``offset + limit`` debt rows.
    first = (debts.join(types, "id_natureza_sk").join(statuses, "id_situacao_sk")
             .orderBy(primary, F.col("file_line")).limit(offset + limit))
    rows = (first.join(scores, "numCDA", "left").join(links, "numCDA", "left")
            .withColumn("_links", F.coalesce(F.col("_links"), F.lit(1))))
    rows = replicate(rows, "_links", "_link_copy")
    page = (rows.orderBy(primary, F.col("file_line"), F.col("_s_line"), F.col("_link_copy"))
            .offset(offset).limit(limit))
    return page.select(
        F.col("numCDA").alias("num_cda_nk"), "valor_saldo",
        (F.lit(as_of_year) - F.col("ano_inscricao")).cast("int").alias("qtde_anos_idade_cda"),
        F.col("cod_situacao_nk").alias("agrupamento_situacao"),
        F.col("nome_natureza").alias("natureza"),
        F.col("probRecuperacao").alias("score"))


def search_debts_default(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """No filters, newest enrolment year first, first page of 100."""
    return search_debts(spark, feeds)


def search_debts_filtered(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Balance 100.00-5000.00, years 2010-2020, type name containing 'taxa',
    cheapest first, rows 21-520."""
    return search_debts(spark, feeds, minSaldo="100.00", maxSaldo="5000.00", minAno=2010,
                        maxAno=2020, natureza="taxa", sort_by="valor", sort_order="asc",
                        limit=500, offset=20)


def search_debts_by_number(spark: SparkSession, feeds: Feeds,
                           number: int = EXAMPLE_CERTIFICATE) -> DataFrame:
    """All rows of one certificate number."""
    return search_debts(spark, feeds, numCDA=number)


def search_debts_balance_page(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Largest balance first (unknown balances before all), 50 rows after 1000."""
    return search_debts(spark, feeds, sort_by="valor", sort_order="desc", limit=50, offset=1000)


def search_debts_by_type_name(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Type names containing any one character followed by SS, oldest first."""
    return search_debts(spark, feeds, natureza="_SS", sort_by="ano", sort_order="asc",
                        limit=200, offset=0)


def _first_links(feeds: Feeds, certificates: DataFrame | None = None) -> DataFrame:
    """Per certificate with debt rows: the person id on its first link line, and
    whether it has links at all."""
    debts = feeds.debts.select("numCDA").distinct()
    if certificates is not None:
        debts = debts.join(certificates, "numCDA")
    first = (feeds.debtor_links.groupBy("numCDA")
             .agg(F.min_by("idPessoa", "file_line").alias("idPessoa")))
    return debts.join(first.withColumn("_linked", F.lit(True)), "numCDA", "left")


def _has_null_member(feeds: Feeds) -> Column:
    """Whether the link feed names a null person id (then that id is a debtor member)."""
    return F.coalesce((feeds.debtor_links.where(F.col("idPessoa").isNull())
                       .select(F.lit(True)).limit(1).scalar()), F.lit(False))


def _attach_debtor(spark: SparkSession, feeds: Feeds, firsts: DataFrame,
                   people: DataFrame | None = None, companies: DataFrame | None = None
                   ) -> DataFrame:
    """Name, type and document of the debtor member each certificate resolves to.

    A certificate without links resolves to the member of a null person id
    when the link feed has one; otherwise it has no debtor.
    """
    resolved = firsts.where(F.col("_linked") | _has_null_member(feeds))
    narrowed = feeds.replace(people=people if people is not None else feeds.people,
                             companies=companies if companies is not None else feeds.companies)
    attrs = debtor_attributes(debtor_master_records(narrowed))
    joined = resolved.join(attrs, resolved["idPessoa"] == attrs["master_id"], "left")
    return joined.select(
        "numCDA",
        F.coalesce(F.col("nome"), F.lit(UNKNOWN_DEBTOR_NAME)).alias("name"),
        F.coalesce(F.col("tipo_pessoa"), F.lit("PJ")).alias("tipo_pessoa"),
        F.col("documento"))


def debtor_of_certificate(spark: SparkSession, feeds: Feeds,
                          number: int = EXAMPLE_CERTIFICATE) -> DataFrame:
    """Debtor of one certificate (its first debtor in fact order), or no row.

    A point lookup in two steps: the certificate's first link is found with
    the number pushed into the scans, then only that person's records are
    read, with the person id pushed into the people and company scans.
    """
    wanted = spark.range(1).select(F.lit(number).cast("long").alias("numCDA"))
    narrowed = feeds.replace(
        debts=feeds.debts.where(F.col("numCDA") == F.lit(number)),
        debtor_links=feeds.debtor_links.where(F.col("numCDA") == F.lit(number)))
    firsts = _first_links(narrowed, wanted)
    found = firsts.select("idPessoa").first()
    person = found["idPessoa"] if found is not None else None
    people = feeds.people.where(F.col("idpessoa") == F.lit(person))
    companies = feeds.companies.where(F.col("idpessoa") == F.lit(person))
    return _attach_debtor(spark, feeds, firsts, people, companies).select(
        "name", "tipo_pessoa", "documento")


def certificate_debtors(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """For every certificate, the debtor the single-certificate lookup returns."""
    return _attach_debtor(spark, feeds, _first_links(feeds)).select(
        F.col("numCDA").alias("num_cda_nk"), "name", "tipo_pessoa", "documento")


def _search_sql(where: str, order: str, limit: int, offset: int) -> str:
    return WAREHOUSE_CTES_SQL + f"""
SELECT f.num_cda_nk, f.valor_saldo, CAST(2026 - f.ano_inscricao AS INTEGER) AS qtde_anos_idade_cda,
       s.cod_situacao_nk AS agrupamento_situacao, t.nome_natureza AS natureza,
       f.prob_recuperacao AS score
FROM fact f JOIN sdim s ON f.id_situacao_sk = s.id_situacao_sk
JOIN tdim t ON f.id_natureza_sk = t.id_natureza_sk
WHERE {where} ORDER BY {order}, f.id_divida_ativa LIMIT {limit} OFFSET {offset}"""


SEARCH_DEBTS_DEFAULT_SQL = _search_sql("true", "f.ano_inscricao DESC NULLS FIRST", 100, 0)
SEARCH_DEBTS_FILTERED_SQL = _search_sql(
    "f.valor_saldo BETWEEN 100.00 AND 5000.00 AND f.ano_inscricao BETWEEN 2010 AND 2020 "
    "AND t.nome_natureza ILIKE '%taxa%'", "f.valor_saldo ASC NULLS LAST", 500, 20)
SEARCH_DEBTS_BY_NUMBER_SQL = _search_sql(
    "f.num_cda_nk = 1000000000004", "f.ano_inscricao DESC NULLS FIRST", 100, 0)
SEARCH_DEBTS_BALANCE_PAGE_SQL = _search_sql("true", "f.valor_saldo DESC NULLS FIRST", 50, 1000)
SEARCH_DEBTS_BY_TYPE_NAME_SQL = _search_sql(
    "t.nome_natureza ILIKE '%_SS%'", "f.ano_inscricao ASC NULLS LAST", 200, 0)

CERTIFICATE_DEBTORS_SQL = WAREHOUSE_CTES_SQL + """,
firsts AS (SELECT num_cda_nk, min(id_divida_ativa) AS first_id FROM fact
           WHERE id_devedor_sk IS NOT NULL GROUP BY 1)
SELECT f.num_cda_nk, d.nome AS name, d.tipo_pessoa, d.documento
FROM firsts x JOIN fact f ON f.id_divida_ativa = x.first_id
JOIN ddim d ON f.id_devedor_sk = d.id_devedor_sk"""

DEBTOR_OF_CERTIFICATE_SQL = CERTIFICATE_DEBTORS_SQL.replace(
    "SELECT f.num_cda_nk, d.nome AS name", "SELECT d.nome AS name") + \
    "\nWHERE f.num_cda_nk = 1000000000004"

#: Every request of ``search_requests`` answered by ranking all the debts it matches.
SEARCH_REQUESTS_SQL = WAREHOUSE_CTES_SQL + r""",
asked AS (
  SELECT * REPLACE (coalesce(sort_by, 'ano') AS sort_by, coalesce(sort_order, 'desc') AS sort_order,
                    coalesce("limit", 100) AS "limit", coalesce("offset", 0) AS "offset")
  FROM search_requests),
matches AS (
  SELECT r.*, f.*, s.cod_situacao_nk, t.nome_natureza,
         CASE sort_by WHEN 'valor' THEN f.valor_saldo ELSE f.ano_inscricao END AS k
  FROM asked r
  JOIN fact f ON (r.numCDA IS NULL OR f.num_cda_nk = r.numCDA)
    AND (minSaldo IS NULL OR f.valor_saldo >= CAST(CAST(minSaldo AS VARCHAR) AS DECIMAL(30,8)))
    AND (maxSaldo IS NULL OR f.valor_saldo <= CAST(CAST(maxSaldo AS VARCHAR) AS DECIMAL(30,8)))
    AND (minAno IS NULL OR f.ano_inscricao >= minAno) AND (maxAno IS NULL OR f.ano_inscricao <= maxAno)
  JOIN sdim s ON f.id_situacao_sk = s.id_situacao_sk
  JOIN tdim t ON f.id_natureza_sk = t.id_natureza_sk
    AND (coalesce(natureza, '') = '' OR t.nome_natureza ILIKE '%' || natureza || '%' ESCAPE '\')
  WHERE sort_by IN ('ano', 'valor') AND sort_order IN ('asc', 'desc')
    AND "limit" BETWEEN 1 AND 500 AND "offset" >= 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY
           CASE WHEN sort_order = 'desc' THEN k IS NOT NULL ELSE k IS NULL END,
           CASE WHEN sort_order = 'desc' THEN -k ELSE k END, id_divida_ativa) - "offset" AS position
  FROM matches)
SELECT request_id, CAST(position AS INTEGER) AS position, num_cda_nk, valor_saldo,
       CAST(2026 - ano_inscricao AS INTEGER) AS qtde_anos_idade_cda,
       cod_situacao_nk AS agrupamento_situacao, nome_natureza AS natureza, prob_recuperacao AS score
FROM ranked WHERE position >= 1 AND position <= "limit"
"""
