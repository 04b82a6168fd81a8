"""Who owes which part of a certificate's balance.

Some certificates are levied on many units at once, and their persons answer
by the area of their units.  Parts are worked out in whole cents and add up to
the balance exactly: each person's part is cut down to whole cents, and the
cents left over go to those whose part was cut most.

A certificate can have a large part of all persons.  Its persons are therefore
never ranked in one task: many of them have parts cut equally, so those are
counted first, and only the group in which the left-over cents run out is
numbered, range by range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrecada.functions.dates import parse_date_text
from arrecada.functions.money import MONEY, to_cents
from arrecada.operators.numbering import exclusive_prefix_sum
from arrecada.plans.versions import latest_by_status_date
from arrecada.session import stored
from arrecada.sources.feeds import Feeds

#: Sorts a null person after all others.
LAST_PERSON = 2**63 - 1


def liable_persons(feeds: Feeds, shares: DataFrame) -> DataFrame:
    """``numCDA``, ``idPessoa`` and ``weight`` of everyone who answers for a certificate.

    Shares with an area count first, a null person among them being one
    person; certificates without any are shared equally by their linked debtors.
    """
    by_area = (shares.dropDuplicates(["file_line"]).where(F.col("areaUnidade") > 0)
               .groupBy("numCDA", "idPessoa").agg(F.sum("areaUnidade").alias("weight")))
    linked = feeds.debtor_links.where(F.col("idPessoa").isNotNull()).select("numCDA", "idPessoa").distinct()
    equally = linked.join(by_area.select("numCDA").distinct(), "numCDA", "left_anti")
    return by_area.unionByName(equally.withColumn("weight", F.lit(1).cast("long")))


def _with_leftover_cents(parts: DataFrame) -> DataFrame:
    """``parts`` with ``extra``: 1 for the persons who get a cent left over, else 0.

    Expects per person what was cut from their part (``cut``, of ``total``).
    """
    groups = parts.groupBy("numCDA", "total", "cut").agg(F.count(F.lit(1)).alias("persons"))
    one = Window.partitionBy("numCDA")
    left = F.expr("sum(cut * persons) over (partition by numCDA) div total")
    more = F.coalesce(F.sum("persons").over(one.orderBy(F.desc("cut")).rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    groups = groups.select("numCDA", "cut", "persons", (left - more).alias("cents"))
    known = parts.join(groups.where("cents > 0"), ["numCDA", "cut"], "left")
    shared = F.coalesce(F.col("cents") < F.col("persons"), F.lit(False))
    settled = known.where(~shared).withColumn("extra", F.col("cents").isNotNull().cast("int"))
    # Here the cents run out: they go to the smallest ids.
    person = F.coalesce("idPessoa", F.lit(LAST_PERSON))
    last = known.where(shared).withColumn("person", person).withColumn("one", F.lit(1).cast("long"))
    last = exclusive_prefix_sum(last, "person", "one", "earlier", groups=["numCDA"])
    last = last.withColumn("extra", (F.col("earlier") < F.col("cents")).cast("int"))
    columns = [*parts.columns, "extra"]
    return settled.select(columns).unionByName(last.select(columns))


def balance_split_among_debtors(feeds: Feeds, shares: DataFrame) -> DataFrame:
    """Each certificate's current balance, split among all who answer for it.

    A certificate that nobody answers for is one null person's; one without a
    known balance is left out.  Parts are in proportion to the weights of
    ``liable_persons``; equal cuts are settled by the smaller id, null last.
    """
    rows = feeds.debts.withColumn("status_date", parse_date_text(F.col("DatSituacao")))
    valor = latest_by_status_date(rows, ["ValSaldo"]).select("numCDA", to_cents(F.col("ValSaldo")).alias("valor"))
    balances = valor.where(F.col("valor").isNotNull())
    persons = liable_persons(feeds, shares)
    totals = persons.groupBy("numCDA").agg(F.sum("weight").cast("decimal(18,0)").alias("total"))
    owed = stored(balances.join(totals, "numCDA", "left"), "balances-owed")
    nobody = owed.where(F.col("total").isNull()).select(
        "numCDA", F.lit(None).cast("long").alias("idPessoa"), "valor")

    cents = (F.abs("valor") * 100).cast("decimal(18,0)")
    exact = cents * F.col("weight").cast("decimal(19,0)")
    parts = (persons.join(owed.where(F.col("total").isNotNull()), "numCDA").withColumn("exact", exact)
             .select("numCDA", "idPessoa", "valor", "total", F.expr("exact div total").alias("whole"),
                     (F.col("exact") % F.col("total")).alias("cut")))
    part = (F.col("whole") + F.col("extra")).cast("decimal(18,0)") * F.signum("valor").cast("int") / 100
    split = _with_leftover_cents(stored(parts, "parts-owed")).select("numCDA", "idPessoa", part.cast(MONEY).alias("valor"))
    return split.unionByName(nobody)


#: Brute-force SQL (DuckDB): one window per certificate over all its persons.
BALANCE_SPLIT_AMONG_DEBTORS_SQL = r"""
WITH p AS (SELECT *, CASE WHEN regexp_full_match(trim(DatSituacao),
      '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
    AND year(try_strptime(substr(trim(DatSituacao), 1, 10), '%Y-%m-%d')) BETWEEN 1678 AND 2261
    THEN try_strptime(substr(trim(DatSituacao), 1, 10), '%Y-%m-%d') END AS d FROM debts),
b AS (SELECT numCDA, CAST(CAST(ValSaldo AS VARCHAR) AS DECIMAL(18,2)) AS valor FROM p
      QUALIFY row_number() OVER (PARTITION BY numCDA ORDER BY d DESC NULLS LAST, file_line DESC) = 1),
a AS (SELECT numCDA, idPessoa, sum(areaUnidade) AS w FROM (SELECT DISTINCT * FROM liability_shares)
      WHERE areaUnidade > 0 GROUP BY 1, 2),
l AS (SELECT DISTINCT numCDA, idPessoa, 1 AS w FROM debtor_links
      WHERE idPessoa IS NOT NULL AND numCDA NOT IN (SELECT numCDA FROM a)),
s AS (SELECT b.numCDA, idPessoa, valor, CAST(abs(valor) * 100 AS HUGEINT) AS c, coalesce(w, 1)::HUGEINT AS w
      FROM b LEFT JOIN (SELECT * FROM a UNION ALL SELECT * FROM l) q USING (numCDA) WHERE valor IS NOT NULL),
t AS (SELECT *, (sum(w) OVER (PARTITION BY numCDA))::HUGEINT AS total FROM s),
f AS (SELECT *, c * w // total AS whole, row_number() OVER (PARTITION BY numCDA
        ORDER BY c * w % total DESC, idPessoa NULLS LAST) AS place FROM t),
g AS (SELECT *, c - (sum(whole) OVER (PARTITION BY numCDA))::HUGEINT AS missing FROM f)
SELECT numCDA, idPessoa,
  CAST((whole + CASE WHEN place <= missing THEN 1 ELSE 0 END) * sign(valor)::INTEGER AS DECIMAL(20,0)) / 100 AS valor
FROM g"""
