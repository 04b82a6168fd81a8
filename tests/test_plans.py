"""Plan checks: everything runs as JVM expressions, and filters reach the scans."""

import pytest

from arrecada.plans import debtors, fact, names, quality, reports, search
from arrecada.sources.feeds import read_feeds


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_filters_reach_every_scan(spark, small_dir):
    df = search.search_debts(spark, read_feeds(spark, small_dir), numCDA=1000000000004)
    scans = [line for line in _physical(df).split("\n") if "FileScan" in line
             and ("debts" in line or "recovery_scores" in line or "debtor_links" in line)]
    assert len(scans) == 3
    assert all("EqualTo(numCDA,1000000000004)" in line for line in scans)


def test_reports_read_only_needed_columns(spark, small_dir):
    df = reports.enrolments_by_year(spark, read_feeds(spark, small_dir))
    debts_scan = [line for line in _physical(df).split("\n")
                  if "FileScan" in line and "debts.parquet" in line][0]
    assert "ReadSchema: struct<numCDA:bigint,anoInscricao:int>" in debts_scan


def test_typed_names_are_never_sent_to_every_task(spark, small_dir):
    lookups = spark.read.parquet(f"{small_dir}/name_lookups.parquet")
    assert "Broadcast" not in _physical(names.debtor_name_matches(read_feeds(spark, small_dir), lookups))


@pytest.mark.parametrize("check", [quality.orphan_feed_rows, quality.certificates_without_debtor,
                                   quality.fact_fanout_by_certificate])
def test_certificates_of_all_feeds_are_counted_without_joins(spark, small_dir, check):
    text = _physical(check(read_feeds(spark, small_dir)))
    assert "Join" not in text and "Sort" not in text


def test_the_fact_is_read_back_and_not_built_again(spark, small_dir):
    built = fact.debt_fact(spark, read_feeds(spark, small_dir))
    plan = built._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
