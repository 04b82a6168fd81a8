"""Reports about debtors: who owes, how much, and who shares certificates.

Debts are summed per certificate before they meet its linked persons, and per
person id before the debtor dimension is joined.  So a company linked to a
tenth of all certificates is combined map-side and the dimension join sees one
row per debtor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrecada.functions.money import MONEY_SUM, exact_sum, to_cents, weighted_amount
from arrecada.operators.components import connected_components
from arrecada.plans.dimensions import debtor_dimension
from arrecada.plans.fact import (
    WAREHOUSE_CTES_SQL, build_dimensions, keyed_debts, weighted_fact, with_debtor_key)
from arrecada.sources.feeds import Feeds

#: The largest company in the register, the default subject of a debtor drill-down.
LARGEST_COMPANY_ID = 7770001


def debtor_rows(spark: SparkSession, feeds: Feeds, debtors: DataFrame | None = None
                ) -> DataFrame:
    """Weighted fact rows with ``id_devedor_sk`` (null when the row has no debtor member)."""
    dims = build_dimensions(spark, feeds)
    rows = weighted_fact(feeds, dims, by_debtor=True)
    return with_debtor_key(rows, debtors if debtors is not None else debtor_dimension(feeds))


def _certificate_debts(spark: SparkSession, feeds: Feeds, *keys: str) -> DataFrame:
    """One row per certificate, linked person id and ``keys`` with its fact rows and balances.

    Debts are summed per certificate before the links are joined, so a
    certificate's debt rows are never repeated for each of its debtors.
    ``quantidade`` counts fact rows; the person id is null without a link.
    """
    balance = F.col("valor_saldo")
    debts = keyed_debts(feeds, build_dimensions(spark, feeds)).groupBy("numCDA", *keys).agg(
        F.count(F.lit(1)).alias("_debts"), F.sum(balance).alias("_saldo"),
        F.sum(F.when(balance > 0, balance)).alias("_positivo"))
    scores = feeds.recovery_scores.groupBy("numCDA").agg(F.count(F.lit(1)).alias("_scores"))
    people = feeds.debtor_links.groupBy("numCDA", "idPessoa").agg(F.count(F.lit(1)).alias("_links"))
    copies = F.coalesce("_scores", F.lit(1)) * F.coalesce("_links", F.lit(1))
    return (debts.join(scores, "numCDA", "left").join(people, "numCDA", "left").select(
        "numCDA", "idPessoa", *keys, (F.col("_debts") * copies).alias("quantidade"),
        weighted_amount(F.col("_saldo"), copies).alias("saldo"),
        weighted_amount(F.col("_positivo"), copies).alias("saldo_positivo")))


def person_type_breakdown(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Fact rows, certificates and balance for PF, PJ and rows without a debtor."""
    debtors = debtor_dimension(feeds)
    per_debtor = with_debtor_key(_certificate_debts(spark, feeds), debtors)
    typed = per_debtor.join(debtors.select("id_devedor_sk", "tipo_pessoa"), "id_devedor_sk", "left")
    return typed.groupBy("tipo_pessoa").agg(
        F.sum("quantidade").cast("long").alias("quantidade"),
        F.countDistinct("numCDA").alias("certificados"), exact_sum(F.col("saldo")).alias("saldo"))


def debtor_portfolio_summary(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Per debtor: fact rows, distinct certificates and types, balances."""
    per = _certificate_debts(spark, feeds, "id_natureza_sk").groupBy("idPessoa").agg(
        F.sum("quantidade").cast("long").alias("quantidade"),
        F.countDistinct("numCDA").alias("certificados"),
        F.countDistinct("id_natureza_sk").alias("tipos"), exact_sum(F.col("saldo")).alias("saldo"),
        F.coalesce(exact_sum(F.col("saldo_positivo")), F.lit(0).cast(MONEY_SUM)).alias("saldo_positivo"))
    per = with_debtor_key(per, debtor_dimension(feeds)).where(F.col("id_devedor_sk").isNotNull())
    return per.select(
        "id_devedor_sk", F.col("idPessoa").alias("id_pessoa_nk"), "quantidade", "certificados",
        "tipos", "saldo", "saldo_positivo")


def top_debtors_by_balance(spark: SparkSession, feeds: Feeds, top: int = 100) -> DataFrame:
    """The ``top`` debtors with the largest summed balance, ranked."""
    debtors = debtor_dimension(feeds)
    per = with_debtor_key(_certificate_debts(spark, feeds).groupBy("idPessoa").agg(
        exact_sum(F.col("saldo")).alias("saldo"), F.count("numCDA").alias("certificados")), debtors)
    per = per.where(F.col("id_devedor_sk").isNotNull() & F.col("saldo").isNotNull())
    leaders = per.orderBy(F.desc("saldo"), F.asc("id_devedor_sk")).limit(top)
    ranked = leaders.withColumn("posicao", F.row_number().over(
        Window.partitionBy().orderBy(F.desc("saldo"), F.asc("id_devedor_sk"))).cast("int"))
    return ranked.join(debtors.drop("id_pessoa_nk"), "id_devedor_sk").select(
        "posicao", "id_devedor_sk", F.col("idPessoa").alias("id_pessoa_nk"), "nome",
        "tipo_pessoa", "certificados", "saldo").orderBy("posicao")


def certificates_of_debtor(spark: SparkSession, feeds: Feeds,
                           person_id: int = LARGEST_COMPANY_ID) -> DataFrame:
    """Every certificate of one debtor with its fact rows and balance.

    Only the debtor's link rows are read (the filter reaches the scan), and
    the debt rows are joined per certificate.
    """
    links = (feeds.debtor_links.where(F.col("idPessoa") == F.lit(person_id))
             .groupBy("numCDA").agg(F.count(F.lit(1)).alias("_copies")))
    rows = weighted_fact(feeds, build_dimensions(spark, feeds))
    scores = (feeds.recovery_scores.groupBy("numCDA")
              .agg(F.count(F.lit(1)).alias("_scores")))
    joined = (rows.select("numCDA", "valor_saldo").join(links, "numCDA")
              .join(scores, "numCDA", "left")
              .withColumn("_w", F.col("_copies") * F.coalesce(F.col("_scores"), F.lit(1))))
    return joined.groupBy(F.col("numCDA").alias("num_cda_nk")).agg(
        F.sum("_w").cast("long").alias("quantidade"),
        exact_sum(weighted_amount(F.col("valor_saldo"), F.col("_w"))).alias("saldo"))


def approx_distinct_debtors_by_type(spark: SparkSession, feeds: Feeds,
                                    relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct debtors per type name (HyperLogLog++, ~1% error).

    A row's debtor member is its person id; rows without one (a null id or no
    link) share the null-id member, which exists only if some link has a null
    id.  So no dimension join is needed.
    """
    dims = build_dimensions(spark, feeds)
    types = keyed_debts(feeds, dims).select("numCDA", "id_natureza_sk").distinct()
    people = feeds.debtor_links.select("numCDA", "idPessoa").distinct()
    rows = types.join(people, "numCDA", "left")
    has_null_member = (feeds.debtor_links.where(F.col("idPessoa").isNull())
                       .select(F.lit(True)).limit(1).scalar())
    is_member = F.col("idPessoa").isNotNull() | F.coalesce(has_null_member, F.lit(False))
    typed = rows.join(dims.types.select("id_natureza_sk", "nome_natureza"), "id_natureza_sk")
    return typed.groupBy("nome_natureza").agg(
        F.approx_count_distinct(F.when(is_member, F.struct("idPessoa")), relative_sd)
        .cast("double").alias("devedores"))


def co_debtor_counts(feeds: Feeds) -> DataFrame:
    """Per certificate in the link feed: distinct debtors and link rows."""
    return feeds.debtor_links.groupBy("numCDA").agg(
        F.countDistinct("idPessoa").alias("devedores"), F.count(F.lit(1)).alias("link_rows"))


def co_debtor_edges(feeds: Feeds) -> DataFrame:
    """Edges tying each debtor of a certificate to that certificate's smallest debtor.

    A star per certificate connects the same debtors as all pairs would,
    with one edge per link instead of a quadratic number.
    """
    links = feeds.debtor_links.where(F.col("idPessoa").isNotNull()).select("numCDA", "idPessoa")
    low = links.groupBy("numCDA").agg(F.min("idPessoa").alias("dst"))
    return (links.join(low, "numCDA").where(F.col("idPessoa") != F.col("dst"))
            .select(F.col("idPessoa").alias("src"), "dst").distinct())


def co_debtor_groups(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Connected components of the co-debtor graph: one row per debtor."""
    nodes = (feeds.debtor_links.where(F.col("idPessoa").isNotNull())
             .select("idPessoa").distinct())
    labels = connected_components(spark, co_debtor_edges(feeds))
    grouped = (nodes.join(labels, nodes["idPessoa"] == labels["node"], "left")
               .select("idPessoa", F.coalesce("component", "idPessoa").alias("group_id")))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("idPessoa", "group_id", "group_size")


def debtor_group_exposure(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Per co-debtor group: members, certificates and their current balance.

    A certificate's current balance is that of its latest debt line; each
    certificate counts once per group.
    """
    groups = co_debtor_groups(spark, feeds)
    members = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))
    certs = (feeds.debtor_links.where(F.col("idPessoa").isNotNull())
             .select("numCDA", "idPessoa").distinct()
             .join(groups.select("idPessoa", "group_id"), "idPessoa")
             .select("group_id", "numCDA").distinct())
    latest = (feeds.debts.groupBy("numCDA")
              .agg(F.max_by("ValSaldo", "file_line").alias("_v"))
              .select("numCDA", to_cents(F.col("_v")).alias("valor")))
    exposure = (certs.join(latest, "numCDA", "left").groupBy("group_id")
                .agg(F.count(F.lit(1)).alias("certificados"), exact_sum(F.col("valor")).alias("saldo")))
    return members.join(exposure, "group_id").select("group_id", "members", "certificados", "saldo")


def shared_document_debtors(feeds: Feeds) -> DataFrame:
    """Documents held by two or more debtor members, with their person ids."""
    dim = debtor_dimension(feeds).where(F.col("documento").isNotNull())
    return (dim.groupBy("documento")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.array_sort(F.collect_list("id_pessoa_nk")).alias("id_pessoa_nks"))
            .where(F.col("members") >= 2))


PERSON_TYPE_BREAKDOWN_SQL = WAREHOUSE_CTES_SQL + """
SELECT d.tipo_pessoa, count(*) AS quantidade, count(DISTINCT f.num_cda_nk) AS certificados,
       CAST(sum(f.valor_saldo) AS DECIMAL(28,2)) AS saldo
FROM fact f LEFT JOIN ddim d ON f.id_devedor_sk = d.id_devedor_sk GROUP BY 1"""

DEBTOR_PORTFOLIO_SUMMARY_SQL = WAREHOUSE_CTES_SQL + """
SELECT f.id_devedor_sk, d.id_pessoa_nk, count(*) AS quantidade,
       count(DISTINCT f.num_cda_nk) AS certificados, count(DISTINCT f.id_natureza_sk) AS tipos,
       CAST(sum(f.valor_saldo) AS DECIMAL(28,2)) AS saldo,
       CAST(coalesce(sum(f.valor_saldo) FILTER (WHERE f.valor_saldo > 0), 0) AS DECIMAL(28,2))
         AS saldo_positivo
FROM fact f JOIN ddim d ON f.id_devedor_sk = d.id_devedor_sk GROUP BY 1, 2"""

TOP_DEBTORS_BY_BALANCE_SQL = WAREHOUSE_CTES_SQL + """,
per AS (SELECT id_devedor_sk, CAST(sum(valor_saldo) AS DECIMAL(28,2)) AS saldo,
               count(DISTINCT num_cda_nk) AS certificados
        FROM fact WHERE id_devedor_sk IS NOT NULL GROUP BY 1 HAVING sum(valor_saldo) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY p.saldo DESC, p.id_devedor_sk) AS INTEGER) AS posicao,
       p.id_devedor_sk, d.id_pessoa_nk, d.nome, d.tipo_pessoa, p.certificados, p.saldo
FROM per p JOIN ddim d ON p.id_devedor_sk = d.id_devedor_sk
ORDER BY p.saldo DESC, p.id_devedor_sk LIMIT 100"""

CERTIFICATES_OF_DEBTOR_SQL = WAREHOUSE_CTES_SQL + """
SELECT f.num_cda_nk, count(*) AS quantidade, CAST(sum(f.valor_saldo) AS DECIMAL(28,2)) AS saldo
FROM fact f JOIN ddim d ON f.id_devedor_sk = d.id_devedor_sk
WHERE d.id_pessoa_nk = 7770001 GROUP BY 1"""

CO_DEBTOR_COUNTS_SQL = """
SELECT numCDA, count(DISTINCT idPessoa) AS devedores, count(*) AS link_rows
FROM debtor_links GROUP BY 1"""

SHARED_DOCUMENT_DEBTORS_SQL = WAREHOUSE_CTES_SQL + """
SELECT documento, count(*) AS members, list_sort(list(id_pessoa_nk)) AS id_pessoa_nks
FROM ddim WHERE documento IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

#: Brute-force components: labels spread along edges, each node keeping the
#: smallest label it has seen, until no label shrinks.
_CO_DEBTOR_GROUPS_CTES_SQL = """
WITH RECURSIVE
l AS (SELECT DISTINCT numCDA, idPessoa FROM debtor_links WHERE idPessoa IS NOT NULL),
hub AS (SELECT numCDA, min(idPessoa) AS hub FROM l GROUP BY 1),
e AS (SELECT l.idPessoa AS src, h.hub AS dst FROM l JOIN hub h USING (numCDA)
      WHERE l.idPessoa <> h.hub
      UNION
      SELECT h.hub, l.idPessoa FROM l JOIN hub h USING (numCDA) WHERE l.idPessoa <> h.hub),
nodes AS (SELECT DISTINCT idPessoa AS node FROM l),
lab(node, label) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.dst, min(lab.label) FROM lab JOIN e ON lab.node = e.src
  JOIN recurring.lab cur ON cur.node = e.dst
  GROUP BY e.dst, cur.label HAVING min(lab.label) < cur.label),
groups AS (SELECT node AS idPessoa, label AS group_id,
                  count(*) OVER (PARTITION BY label) AS group_size FROM lab)
"""

CO_DEBTOR_GROUPS_SQL = _CO_DEBTOR_GROUPS_CTES_SQL + "SELECT * FROM groups"

DEBTOR_GROUP_EXPOSURE_SQL = _CO_DEBTOR_GROUPS_CTES_SQL + """,
latest AS (SELECT numCDA, CAST(CAST(ValSaldo AS VARCHAR) AS DECIMAL(18,2)) AS valor FROM (
             SELECT *, row_number() OVER (PARTITION BY numCDA ORDER BY file_line DESC) AS rn
             FROM debts) WHERE rn = 1),
certs AS (SELECT DISTINCT g.group_id, l.numCDA FROM l JOIN groups g USING (idPessoa))
SELECT c.group_id, max(g.group_size) AS members, count(*) AS certificados,
       CAST(sum(t.valor) AS DECIMAL(28,2)) AS saldo
FROM certs c JOIN (SELECT DISTINCT group_id, group_size FROM groups) g USING (group_id)
LEFT JOIN latest t USING (numCDA) GROUP BY 1"""
