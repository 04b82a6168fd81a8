"""Checks of the raw feeds: fan-out, orphans, duplicates and row validation.

Each check is a grouped aggregation or a join on certificate number; the
reference lists of types and statuses are broadcast after a size check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrecada.functions.dates import parse_date_text
from arrecada.operators.broadcast import bounded_broadcast
from arrecada.session import fresh_path
from arrecada.sources.feeds import FEED_SCHEMAS, Feeds

#: Problem names of the debt row validation, in alphabetical order.
PROBLEMS = ("bad_registration_date", "bad_status_date", "negative_balance", "null_balance",
            "unknown_status", "unknown_type")


def certificate_rows(feeds: Feeds, *names: str) -> DataFrame:
    """Per certificate, its number of rows in each named feed, and ``_named``, its links with a person.

    All feeds are counted in one aggregation.  Counts take little room in a shuffle, so
    one task gets very many certificates; joining counts would have it hold and sort each
    feed's certificates as well.  A missing number never equals that of another feed.
    """
    def counted(place: int, name: str) -> DataFrame:
        feed, none = getattr(feeds, name), F.lit(None)
        return feed.select(
            "numCDA", F.when(F.col("numCDA").isNull(), place).alias("_feed"),
            *[(F.lit(1) if other == name else none).cast("int").alias(other) for other in names],
            (F.col("idPessoa") if name == "debtor_links" else none).cast("long").alias("_named"))

    rows = reduce(DataFrame.unionAll, [counted(place, name) for place, name in enumerate(names)])
    return rows.groupBy("numCDA", "_feed").agg(*[F.count(c).alias(c) for c in (*names, "_named")]).drop("_feed")


def fact_fanout_by_certificate(feeds: Feeds) -> DataFrame:
    """Per certificate in the debt feed: debt, score and link rows and fact rows."""
    counts = certificate_rows(feeds, "debts", "recovery_scores", "debtor_links").where("debts > 0")
    scores, links = F.col("recovery_scores"), F.col("debtor_links")
    return counts.select(
        "numCDA", F.col("debts").alias("debt_rows"), scores.alias("score_rows"), links.alias("link_rows"),
        (F.col("debts") * F.greatest(scores, F.lit(1)) * F.greatest(links, F.lit(1))).alias("fact_rows"))


def certificates_without_debtor(feeds: Feeds) -> DataFrame:
    """Certificates no debtor answers for (no link with a non-null person id)."""
    counts = certificate_rows(feeds, "debts", "debtor_links").where("debts > 0 AND _named = 0")
    return counts.select("numCDA", F.col("debts").alias("debt_rows"), F.col("debtor_links").alias("link_rows"))


def _known(codes: DataFrame, column: str) -> DataFrame:
    return bounded_broadcast(codes.select(F.col(column).alias("_code")).distinct()
                             .withColumn("_known", F.lit(True)), codes)


def debt_rows_with_code_checks(feeds: Feeds) -> DataFrame:
    """Debt rows flagged with whether their type and status are known."""
    types = _known(feeds.debt_types, "idNaturezadivida").withColumnRenamed("_known", "_type_ok")
    statuses = _known(feeds.debt_statuses, "codSituacaoCDA").withColumnRenamed(
        "_known", "_status_ok")
    debts = feeds.debts
    return (debts.join(types, debts["idNaturezaDivida"] == types["_code"], "left").drop("_code")
            .join(statuses, debts["codSituacaoCDA"] == statuses["_code"], "left").drop("_code")
            .withColumn("_type_ok", F.coalesce("_type_ok", F.lit(False)))
            .withColumn("_status_ok", F.coalesce("_status_ok", F.lit(False))))


def unmatched_debt_codes(feeds: Feeds) -> DataFrame:
    """Type ids and status codes used by debt rows but missing from the lists."""
    rows = debt_rows_with_code_checks(feeds)
    types = (rows.where(~F.col("_type_ok"))
             .groupBy(F.col("idNaturezaDivida").alias("code")).agg(F.count(F.lit(1)).alias("debt_rows"))
             .withColumn("code_kind", F.lit("type")))
    statuses = (rows.where(~F.col("_status_ok"))
                .groupBy(F.col("codSituacaoCDA").alias("code"))
                .agg(F.count(F.lit(1)).alias("debt_rows"))
                .withColumn("code_kind", F.lit("status")))
    return types.unionByName(statuses).select("code_kind", "code", "debt_rows")


def orphan_feed_rows(feeds: Feeds) -> DataFrame:
    """Score and link rows naming certificates absent from the debt feed."""
    names = ("recovery_scores", "debtor_links")
    counts = certificate_rows(feeds, "debts", *names).where("debts = 0")
    per_feed = F.explode(F.array(*[F.struct(F.lit(n).alias("feed"), F.col(n).alias("rows")) for n in names]))
    return counts.select("numCDA", per_feed.alias("f")).where("f.rows > 0").select("f.feed", "numCDA", "f.rows")


def duplicate_certificate_report(feeds: Feeds) -> DataFrame:
    """Certificates with more than one debt row: copies and later versions."""
    return (feeds.debts.groupBy("numCDA").agg(
        F.count(F.lit(1)).alias("debt_rows"),
        F.countDistinct("file_line").alias("distinct_lines"),
        F.countDistinct("codSituacaoCDA").alias("distinct_statuses"),
        F.min("file_line").alias("first_line"), F.max("file_line").alias("last_line"))
        .where(F.col("debt_rows") > 1))


def debt_row_problems(feeds: Feeds) -> DataFrame:
    """Every debt row (all columns) with ``problems``, its failed checks in name order."""
    rows = debt_rows_with_code_checks(feeds)
    checks = {
        "bad_registration_date": parse_date_text(F.col("datCadastramento")).isNull(),
        "bad_status_date": F.col("DatSituacao").isNotNull()
        & parse_date_text(F.col("DatSituacao")).isNull(),
        "negative_balance": F.coalesce(F.col("ValSaldo") < 0, F.lit(False)),
        "null_balance": F.col("ValSaldo").isNull(),
        "unknown_status": ~F.col("_status_ok"),
        "unknown_type": ~F.col("_type_ok"),
    }
    flagged = F.array(*[F.when(checks[name], F.lit(name)) for name in PROBLEMS])
    return rows.withColumn("problems", F.filter(flagged, lambda p: p.isNotNull())).drop(
        "_type_ok", "_status_ok")


def debt_row_validation(spark: SparkSession, feeds: Feeds, target: str | None = None
                        ) -> DataFrame:
    """Validate every debt row and split the feed into a clean table and a quarantine.

    Writes ``{target}/clean`` (debt columns) and ``{target}/quarantine`` (debt
    columns and problems), then returns ``file_line, numCDA, problems`` for
    every row from what was written.
    """
    target = target or fresh_path(spark, "debt_row_validation")
    checked = debt_row_problems(feeds)
    columns = [f.name for f in FEED_SCHEMAS["debts"].fields]
    clean = checked.where(F.size("problems") == 0).select(*columns)
    quarantine = checked.where(F.size("problems") > 0).select(*columns, "problems")
    clean.write.mode("errorifexists").parquet(f"{target}/clean")
    quarantine.write.mode("errorifexists").parquet(f"{target}/quarantine")
    written_clean = spark.read.parquet(f"{target}/clean").select(
        "file_line", "numCDA", F.array().cast("array<string>").alias("problems"))
    written_bad = spark.read.parquet(f"{target}/quarantine").select("file_line", "numCDA", "problems")
    return written_clean.unionByName(written_bad)


FACT_FANOUT_BY_CERTIFICATE_SQL = """
WITH d AS (SELECT numCDA, count(*) AS debt_rows FROM debts GROUP BY 1),
s AS (SELECT numCDA, count(*) AS n FROM recovery_scores GROUP BY 1),
l AS (SELECT numCDA, count(*) AS n FROM debtor_links GROUP BY 1)
SELECT d.numCDA, d.debt_rows, coalesce(s.n, 0) AS score_rows, coalesce(l.n, 0) AS link_rows,
       d.debt_rows * greatest(coalesce(s.n, 0), 1) * greatest(coalesce(l.n, 0), 1) AS fact_rows
FROM d LEFT JOIN s USING (numCDA) LEFT JOIN l USING (numCDA)"""

CERTIFICATES_WITHOUT_DEBTOR_SQL = """
WITH d AS (SELECT numCDA, count(*) AS debt_rows FROM debts GROUP BY 1),
l AS (SELECT numCDA, count(*) AS link_rows, count(idPessoa) AS named FROM debtor_links GROUP BY 1)
SELECT d.numCDA, d.debt_rows, coalesce(l.link_rows, 0) AS link_rows
FROM d LEFT JOIN l USING (numCDA) WHERE coalesce(l.named, 0) = 0"""

UNMATCHED_DEBT_CODES_SQL = """
SELECT 'type' AS code_kind, idNaturezaDivida AS code, count(*) AS debt_rows FROM debts
WHERE idNaturezaDivida IS NULL OR idNaturezaDivida NOT IN (SELECT idNaturezadivida FROM debt_types)
GROUP BY 2
UNION ALL
SELECT 'status', codSituacaoCDA, count(*) FROM debts
WHERE codSituacaoCDA IS NULL OR codSituacaoCDA NOT IN (SELECT codSituacaoCDA FROM debt_statuses)
GROUP BY 2"""

ORPHAN_FEED_ROWS_SQL = """
SELECT 'recovery_scores' AS feed, numCDA, count(*) AS rows FROM recovery_scores
WHERE numCDA NOT IN (SELECT numCDA FROM debts) GROUP BY 2
UNION ALL
SELECT 'debtor_links', numCDA, count(*) FROM debtor_links
WHERE numCDA NOT IN (SELECT numCDA FROM debts) GROUP BY 2"""

DUPLICATE_CERTIFICATE_REPORT_SQL = """
SELECT numCDA, count(*) AS debt_rows, count(DISTINCT file_line) AS distinct_lines,
       count(DISTINCT codSituacaoCDA) AS distinct_statuses, min(file_line) AS first_line,
       max(file_line) AS last_line
FROM debts GROUP BY 1 HAVING count(*) > 1"""

_VALID_DATE_SQL = r"""CASE WHEN regexp_full_match(trim({c}),
    '\d{{4}}-\d{{2}}-\d{{2}}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
  AND year(try_strptime(substr(trim({c}), 1, 10), '%Y-%m-%d')) BETWEEN 1678 AND 2261
  THEN CAST(try_strptime(substr(trim({c}), 1, 10), '%Y-%m-%d') AS DATE) END"""

DEBT_ROW_VALIDATION_SQL = """
WITH p AS (
  SELECT d.*, """ + _VALID_DATE_SQL.format(c="datCadastramento") + """ AS dc,
         """ + _VALID_DATE_SQL.format(c="DatSituacao") + """ AS ds,
         coalesce(d.idNaturezaDivida IN (SELECT idNaturezadivida FROM debt_types), false) AS type_ok,
         coalesce(d.codSituacaoCDA IN (SELECT codSituacaoCDA FROM debt_statuses), false) AS status_ok
  FROM debts d)
SELECT file_line, numCDA, list_filter([
  CASE WHEN dc IS NULL THEN 'bad_registration_date' END,
  CASE WHEN DatSituacao IS NOT NULL AND ds IS NULL THEN 'bad_status_date' END,
  CASE WHEN ValSaldo < 0 THEN 'negative_balance' END,
  CASE WHEN ValSaldo IS NULL THEN 'null_balance' END,
  CASE WHEN NOT status_ok THEN 'unknown_status' END,
  CASE WHEN NOT type_ok THEN 'unknown_type' END], lambda x: x IS NOT NULL) AS problems
FROM p"""
