"""Current state of each certificate.

Two notions of "current": the row with the latest valid status date (late
lines carrying an older date do not win), and the latest line of the feed.
Both are one aggregation per certificate with ``max_by``, combined
map-side, so a certificate with many versions never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from arrecada.functions.categories import STATUS_CANCELLED, STATUS_PAID, tax_category
from arrecada.functions.dates import parse_date_text
from arrecada.functions.money import MONEY, MONEY_SUM, exact_sum, to_cents
from arrecada.plans.dimensions import debt_type_dimension, status_dimension
from arrecada.plans.fact import WAREHOUSE_CTES_SQL
from arrecada.session import fresh_path
from arrecada.sources.buckets import read_state, upsert
from arrecada.sources.feeds import FEED_SCHEMAS, Feeds

#: Until this day certificates are observed, so that the estimate is repeatable.
LAST_DAY = "2026-12-31"
DEBT_COLUMNS = [f.name for f in FEED_SCHEMAS["debts"].fields]
STATE_COLUMNS = ["numCDA", "file_line", "codSituacaoCDA", "ValSaldo", "status_date"]


def status_rank(status_date: F.Column, file_line: F.Column) -> F.Column:
    """Order of versions: a known status date beats an unknown one, later dates
    beat earlier ones, and a later line breaks ties."""
    return F.struct(status_date.isNotNull().alias("known"), status_date.alias("date"),
                    file_line.alias("line"))


def latest_by_status_date(rows: DataFrame, columns: list[str] = STATE_COLUMNS[1:]) -> DataFrame:
    """``columns`` of the row with the best ``status_rank`` per certificate
    (rows need ``status_date``)."""
    chosen = F.max_by(F.struct(*[F.col(c) for c in columns]),
                      status_rank(F.col("status_date"), F.col("file_line")))
    return (rows.groupBy("numCDA").agg(chosen.alias("_s"))
            .select("numCDA", *[F.col(f"_s.{c}").alias(c) for c in columns]))


def latest_certificate_version(feeds: Feeds) -> DataFrame:
    """Per certificate, its debt row with the latest valid status date."""
    rows = feeds.debts.withColumn("status_date", parse_date_text(F.col("DatSituacao")))
    return latest_by_status_date(rows)


def _versions(feeds: Feeds, *columns: str) -> DataFrame:
    """One row per certificate and status date, described by the last line among its rows.

    Chosen before any window runs, so a window sorts no more rows of a
    certificate than there are dates.
    """
    last = F.max_by(F.struct("file_line", "codSituacaoCDA", "ValSaldo", *columns), F.col("file_line"))
    return (feeds.debts.withColumn("valid_from", parse_date_text(F.col("DatSituacao")))
            .groupBy("numCDA", "valid_from").agg(last.alias("_v")).select("numCDA", "valid_from", "_v.*"))


def _in_time() -> WindowSpec:
    """A certificate's versions in time; only the first can lack a date."""
    return Window.partitionBy("numCDA").orderBy(F.asc_nulls_first("valid_from"))


def certificate_history(feeds: Feeds) -> DataFrame:
    """Every status and balance a certificate had, with the days from and until which it held.

    Rows of one status date are one version, described by the last line among
    them.  An unknown date comes first.  ``valid_to`` is the day the next version
    starts, null for the current one.
    """
    until = F.lead("valid_from").over(_in_time())
    return _versions(feeds).select("numCDA", "file_line", "valid_from", until.alias("valid_to"),
                                   until.isNull().alias("is_current"), "codSituacaoCDA", "ValSaldo")


def balance_movement_by_year(feeds: Feeds) -> DataFrame:
    """Yearly statement of the debt stock per tax category.

    Each version of a certificate moves the stock by the difference of its
    balance to the one before: as new debt for the first version, else as paid,
    cancelled or other by the version's status.  Movements without a date come
    before all years.  A certificate belongs to the category of its current type.
    """
    whole = _in_time().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    balance = F.coalesce(to_cents(F.col("ValSaldo")), F.lit(0).cast(MONEY))
    moves = (_versions(feeds, "idNaturezaDivida").withColumn("balance", balance)
             .withColumn("before", F.lag("balance").over(_in_time()))
             .withColumn("type", F.last("idNaturezaDivida").over(whole)))
    types = debt_type_dimension(feeds).select("id_natureza_nk", "nome_natureza")
    statuses = status_dimension(feeds).select("cod_situacao_nk", "nome_situacao")
    moves = (moves.join(types, F.col("type") == F.col("id_natureza_nk"), "left")
             .join(statuses, F.col("codSituacaoCDA") == F.col("cod_situacao_nk"), "left"))
    kind = (F.when(F.col("before").isNull(), "novas").when(F.col("nome_situacao") == STATUS_PAID, "pagas")
            .when(F.col("nome_situacao") == STATUS_CANCELLED, "canceladas").otherwise("outras"))
    change = F.col("balance") - F.coalesce("before", F.lit(0))
    kinds = ("novas", "pagas", "canceladas", "outras")
    total = lambda of: exact_sum(F.when(kind == of, change).otherwise(0))
    years = moves.groupBy(tax_category(F.col("nome_natureza")).alias("categoria"), F.year("valid_from").alias("ano")).agg(
        *[total(of).alias(of) for of in kinds], exact_sum(change).alias("all"))
    so_far = Window.partitionBy("categoria").orderBy(F.asc_nulls_first("ano"))
    final = F.sum("all").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(MONEY_SUM)
    return (years.withColumn("saldo_final", final).where(F.col("ano").isNotNull())
            .select("categoria", "ano", (F.col("saldo_final") - F.col("all")).cast(MONEY_SUM).alias("saldo_inicial"),
                    *kinds, "saldo_final"))


def _followed_certificates(feeds: Feeds) -> DataFrame:
    """Each certificate once, by its current version: ``categoria``, ``opened``, ``closed`` and ``paid``.

    It opens on its registration date, and a paid or cancelled one closes on
    its status date.  Certificates without the dates this needs are left out.
    """
    rows = (feeds.debts.withColumn("status_date", parse_date_text(F.col("DatSituacao")))
            .withColumn("opened", parse_date_text(F.col("datCadastramento"))))
    current = latest_by_status_date(
        rows, ["idNaturezaDivida", "codSituacaoCDA", "status_date", "opened"])
    types = debt_type_dimension(feeds).select("id_natureza_nk", "nome_natureza")
    closing = status_dimension(feeds).where(F.col("nome_situacao").isin(STATUS_PAID, STATUS_CANCELLED))
    settled = F.col("cod_situacao_nk").isNotNull()
    return (current.join(types, F.col("idNaturezaDivida") == F.col("id_natureza_nk"), "left")
            .join(closing, F.col("codSituacaoCDA") == F.col("cod_situacao_nk"), "left")
            .where(F.col("opened").isNotNull() & (~settled | F.col("status_date").isNotNull()))
            .select(tax_category(F.col("nome_natureza")).alias("categoria"), "opened",
                    F.when(settled, F.col("status_date")).alias("closed"),
                    F.coalesce(F.col("nome_situacao") == STATUS_PAID, F.lit(False)).alias("paid")))


def open_certificates_by_month(feeds: Feeds) -> DataFrame:
    """Certificates registered, settled and still open per tax category and month.

    Each certificate counts once, by its current version.  It opens in its
    registration month; a paid or cancelled one closes in the month of its status
    date.  Certificates without the dates this needs are left out.
    """
    month = lambda day: F.trunc(day, "month").alias("mes")
    events = _followed_certificates(feeds).select("categoria", F.explode(F.array_compact(F.array(
        F.struct(month(F.col("opened")), F.lit(1).alias("a"), F.lit(0).alias("e")),
        F.when(F.col("closed").isNotNull(), F.struct(month(F.col("closed")), F.lit(0).alias("a"),
                                                     F.lit(1).alias("e")))))).alias("_m"))
    months = events.groupBy("categoria", "_m.mes").agg(
        F.sum("_m.a").alias("abertas"), F.sum("_m.e").alias("encerradas"))
    so_far = Window.partitionBy("categoria").orderBy("mes")
    return months.withColumn("em_aberto", F.sum(F.col("abertas") - F.col("encerradas")).over(so_far))


def unpaid_share_by_age(feeds: Feeds, last_day: str = LAST_DAY) -> DataFrame:
    """Share of debts still unpaid so many months after registration, per tax category.

    The Kaplan-Meier estimate: a certificate counts as unpaid for as long as it
    is observed, until it is paid or cancelled or until ``last_day``.  Those that
    would end after that day, or before they begin, are left out.
    """
    end, limit = F.coalesce("closed", F.lit(last_day).cast("date")), F.lit(last_day).cast("date")
    month = lambda day: F.year(day) * 12 + F.month(day)
    ages = (_followed_certificates(feeds).where((end <= limit) & (end >= F.col("opened")))
            .groupBy("categoria", (month(end) - month("opened")).cast("int").alias("meses"))
            .agg(F.count(F.lit(1)).alias("ended"), F.count_if("paid").alias("pagas")))
    by_age = Window.partitionBy("categoria").orderBy("meses")
    at_risk = F.sum("ended").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    paid = ages.withColumn("em_risco", at_risk).where(F.col("pagas") > 0)
    survived = F.product(1 - F.col("pagas") / F.col("em_risco"))
    return paid.select("categoria", "meses", "em_risco", "pagas", survived.over(
        by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("nao_paga"))


def latest_line(rows: DataFrame) -> DataFrame:
    """Per certificate, the debt row with the greatest file line (all debt columns)."""
    chosen = F.max_by(F.struct(*[F.col(c) for c in DEBT_COLUMNS]), F.col("file_line"))
    return rows.groupBy("numCDA").agg(chosen.alias("_s")).select(
        *[F.col(f"_s.{c}").alias(c) for c in DEBT_COLUMNS])


def upsert_by_arrival(spark: SparkSession, state_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of debt rows into the current-state table at ``state_path``.

    The table holds one row per certificate, its greatest file line.  Each
    merge rewrites only the buckets of the batch's certificates and is published
    when complete, so a stop mid-write leaves the previous state in force, and
    replaying the feed or any earlier part of it changes nothing.
    """
    upsert(spark, state_path, FEED_SCHEMAS["debts"], "numCDA", batch.select(*DEBT_COLUMNS),
           lambda current, rows: latest_line(current.unionByName(rows)))
    return read_state(spark, state_path, FEED_SCHEMAS["debts"])


def certificate_upsert_by_arrival(spark: SparkSession, feeds: Feeds,
                                  state_path: str | None = None) -> DataFrame:
    """Upsert the whole debt feed into a current-state table keyed by certificate."""
    state_path = state_path or fresh_path(spark, "certificate_state")
    return upsert_by_arrival(spark, state_path, feeds.debts)


_DATE_OK = r"""regexp_full_match(trim({c}), '\d{{4}}-\d{{2}}-\d{{2}}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
  AND year(try_strptime(substr(trim({c}), 1, 10), '%Y-%m-%d')) BETWEEN 1678 AND 2261"""

LATEST_CERTIFICATE_VERSION_SQL = """
WITH p AS (SELECT *, CASE WHEN """ + _DATE_OK.format(c="DatSituacao") + """
  THEN CAST(try_strptime(substr(trim(DatSituacao), 1, 10), '%Y-%m-%d') AS DATE) END AS status_date
  FROM debts),
r AS (SELECT *, row_number() OVER (PARTITION BY numCDA
        ORDER BY status_date IS NOT NULL DESC, status_date DESC, file_line DESC) AS rn FROM p)
SELECT numCDA, file_line, codSituacaoCDA, ValSaldo, status_date FROM r WHERE rn = 1"""

CERTIFICATE_UPSERT_BY_ARRIVAL_SQL = """
SELECT numCDA, anoInscricao, idNaturezaDivida, codSituacaoCDA, ValSaldo, datCadastramento,
       DatSituacao, codFaseCobranca, file_line
FROM (SELECT *, row_number() OVER (PARTITION BY numCDA ORDER BY file_line DESC) AS rn FROM debts)
WHERE rn = 1"""

CERTIFICATE_HISTORY_SQL = """
WITH p AS (SELECT *, CASE WHEN """ + _DATE_OK.format(c="DatSituacao") + """
  THEN CAST(try_strptime(substr(trim(DatSituacao), 1, 10), '%Y-%m-%d') AS DATE) END AS valid_from
  FROM debts),
v AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY numCDA, valid_from
                                                 ORDER BY file_line DESC) = 1)
SELECT numCDA, file_line, valid_from, valid_to, valid_to IS NULL AS is_current,
       codSituacaoCDA, ValSaldo
FROM (SELECT *, (SELECT min(n.valid_from) FROM v n WHERE n.numCDA = v.numCDA
          AND (v.valid_from IS NULL OR n.valid_from > v.valid_from)) AS valid_to FROM v)"""

OPEN_CERTIFICATES_BY_MONTH_SQL = WAREHOUSE_CTES_SQL + """,
cur AS (SELECT * FROM pdebts QUALIFY row_number() OVER (PARTITION BY numCDA
          ORDER BY data_situacao IS NOT NULL DESC, data_situacao DESC, file_line DESC) = 1),
c AS (SELECT coalesce((SELECT any_value(g.categoria) FROM categorised g JOIN tdim t USING (id_natureza_sk)
                       WHERE t.id_natureza_nk = cur.idNaturezaDivida), 'Outros') AS categoria,
        data_cadastro AS a,
        CASE WHEN codSituacaoCDA IN (SELECT cod_situacao_nk FROM sdim
               WHERE nome_situacao IN ('Paga', 'Cancelada')) THEN data_situacao END AS e,
        coalesce(codSituacaoCDA IN (SELECT cod_situacao_nk FROM sdim WHERE cod_situacao_nk IS NOT NULL
               AND nome_situacao IN ('Paga', 'Cancelada')), false) AS closed FROM cur),
k AS (SELECT * FROM c WHERE a IS NOT NULL AND (NOT closed OR e IS NOT NULL)),
m AS (SELECT DISTINCT categoria, CAST(date_trunc('month', a) AS DATE) AS mes FROM k
      UNION SELECT categoria, CAST(date_trunc('month', e) AS DATE) FROM k WHERE e IS NOT NULL)
SELECT m.categoria, m.mes,
       count(*) FILTER (WHERE date_trunc('month', a) = mes) AS abertas,
       count(*) FILTER (WHERE date_trunc('month', e) = mes) AS encerradas,
       count(*) FILTER (WHERE date_trunc('month', a) <= mes)
         - count(*) FILTER (WHERE date_trunc('month', e) <= mes) AS em_aberto
FROM m JOIN k USING (categoria) GROUP BY 1, 2"""

BALANCE_MOVEMENT_BY_YEAR_SQL = WAREHOUSE_CTES_SQL + """,
v AS (SELECT * FROM pdebts QUALIFY row_number() OVER (PARTITION BY numCDA, data_situacao
                                                      ORDER BY file_line DESC) = 1),
b AS (SELECT *, coalesce(CAST(CAST(ValSaldo AS VARCHAR) AS DECIMAL(18,2)), 0) AS bal FROM v),
m AS (SELECT b.numCDA, b.data_situacao AS d, b.codSituacaoCDA, p.numCDA AS earlier,
        b.bal - coalesce(p.bal, 0) AS change,
        (SELECT c.idNaturezaDivida FROM b c WHERE c.numCDA = b.numCDA
         ORDER BY c.data_situacao DESC NULLS LAST LIMIT 1) AS tipo
      FROM b LEFT JOIN b p ON p.numCDA = b.numCDA AND b.data_situacao IS NOT NULL
        AND p.data_situacao IS NOT DISTINCT FROM (SELECT max(q.data_situacao) FROM b q
              WHERE q.numCDA = b.numCDA AND q.data_situacao < b.data_situacao)),
k AS (SELECT change, year(d) AS ano,
        coalesce((SELECT any_value(g.categoria) FROM categorised g JOIN tdim t USING (id_natureza_sk)
                  WHERE t.id_natureza_nk = m.tipo), 'Outros') AS categoria,
        CASE WHEN earlier IS NULL THEN 'novas' WHEN s.nome_situacao = 'Paga' THEN 'pagas'
             WHEN s.nome_situacao = 'Cancelada' THEN 'canceladas' ELSE 'outras' END AS kind
      FROM m LEFT JOIN sdim s ON s.cod_situacao_nk = m.codSituacaoCDA),
y AS (SELECT DISTINCT categoria, ano FROM k WHERE ano IS NOT NULL)
SELECT y.categoria, CAST(y.ano AS INTEGER) AS ano,
  coalesce(sum(change) FILTER (WHERE k.ano IS NULL OR k.ano < y.ano), 0) AS saldo_inicial,
  coalesce(sum(change) FILTER (WHERE k.ano = y.ano AND kind = 'novas'), 0) AS novas,
  coalesce(sum(change) FILTER (WHERE k.ano = y.ano AND kind = 'pagas'), 0) AS pagas,
  coalesce(sum(change) FILTER (WHERE k.ano = y.ano AND kind = 'canceladas'), 0) AS canceladas,
  coalesce(sum(change) FILTER (WHERE k.ano = y.ano AND kind = 'outras'), 0) AS outras,
  coalesce(sum(change) FILTER (WHERE k.ano IS NULL OR k.ano <= y.ano), 0) AS saldo_final
FROM y JOIN k USING (categoria) GROUP BY 1, 2"""

UNPAID_SHARE_BY_AGE_SQL = OPEN_CERTIFICATES_BY_MONTH_SQL.split("m AS (SELECT DISTINCT")[0].replace(
    "false) AS closed FROM cur)", """false) AS closed,
        coalesce(codSituacaoCDA IN (SELECT cod_situacao_nk FROM sdim WHERE nome_situacao = 'Paga'), false) AS paid
        FROM cur)""") + """
o AS (SELECT categoria, a, coalesce(e, DATE '2026-12-31') AS z, paid FROM k),
n AS (SELECT categoria, paid, CAST(datediff('month', a, z) AS INTEGER) AS meses FROM o
      WHERE z <= DATE '2026-12-31' AND z >= a),
r AS (SELECT categoria, p.meses, count(*) AS em_risco,
        count(*) FILTER (WHERE paid AND n.meses = p.meses) AS pagas
      FROM (SELECT DISTINCT categoria, meses FROM n WHERE paid) p JOIN n USING (categoria)
      WHERE n.meses >= p.meses GROUP BY 1, 2)
SELECT *, product(1 - pagas / em_risco) OVER (PARTITION BY categoria ORDER BY meses) AS nao_paga FROM r"""
