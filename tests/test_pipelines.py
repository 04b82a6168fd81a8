"""Refresh, audit, exports, CSV feeds, streaming restarts and approximate reports."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from arrecada.plans import debtors, exports, quality, reports, versions
from arrecada.sources.feeds import read_feeds
from arrecada.streaming import debts as streams
from tests.helpers import golden_feeds, rows_of, same_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="arrecada-test-")


def test_upsert_replay_changes_nothing(spark, small_dir):
    feeds = read_feeds(spark, small_dir)
    state = os.path.join(_scratch(), "state")
    once = rows_of(versions.upsert_by_arrival(spark, state, feeds.debts))
    early = feeds.debts.where(F.col("file_line") < 1000)
    again = rows_of(versions.upsert_by_arrival(spark, state, early))
    assert same_rows(once, again)


def test_row_validation_splits_feed(spark):
    feeds = golden_feeds(spark)
    target = os.path.join(_scratch(), "validation")
    rows = {r[0]: r[2] for r in rows_of(quality.debt_row_validation(spark, feeds, target))}
    assert rows[1] == ()
    assert rows[3] == ("bad_registration_date", "negative_balance")
    assert rows[5] == ("unknown_type",)
    assert rows[6] == ("null_balance", "unknown_status")
    assert spark.read.parquet(f"{target}/clean").count() == 3
    assert spark.read.parquet(f"{target}/quarantine").count() == 3


def test_feed_csv_ingest_has_no_mismatch(spark, small_dir):
    feeds = read_feeds(spark, small_dir)
    out = rows_of(exports.feed_csv_ingest(spark, feeds, os.path.join(_scratch(), "csv")))
    assert len(out) == 7 and all(m == 0 for _, _, m in out)
    assert dict((t, n) for t, n, _ in out)["debts"] == feeds.debts.count()


def test_json_records_keep_nulls_and_keys(spark):
    feeds = golden_feeds(spark)
    out = rows_of(exports.report_json_export(spark, feeds, os.path.join(_scratch(), "json")))
    records = [(r, json.loads(j)) for r, j in out]
    balances = [rec for r, rec in records if r == "balance_by_debt_type"]
    assert {"name": "ISS", "Saldo": None} in balances
    status = [rec for r, rec in records if r == "status_distribution"][0]
    assert set(status) == {"name", "Em cobranca", "Cancelada", "Quitada"}


def test_flat_export_keeps_every_fact_row(spark, small_dir):
    feeds = read_feeds(spark, small_dir)
    target = os.path.join(_scratch(), "flat")
    flat = exports.flat_debt_export(spark, feeds, target)
    assert flat.count() == flat.select("id_divida_ativa").distinct().count()
    assert any(name.startswith("ano_inscricao=") for name in os.listdir(target))


def _split_feed(spark, feeds_dir: str, parts: int) -> str:
    folder = os.path.join(_scratch(), "incoming")
    debts = spark.read.parquet(f"{feeds_dir}/debts.parquet")
    # Arrival order differs from file order: lines land shuffled across files.
    debts.repartition(parts, F.rand(5)).write.parquet(folder)
    return folder


@pytest.mark.parametrize("job", ["landing", "dedup", "months", "balance", "latest"])
def test_streams_survive_restart(spark, small_dir, job):
    feeds = read_feeds(spark, small_dir)
    source = _split_feed(spark, small_dir, 6)
    base = _scratch()
    files = sorted(f for f in os.listdir(source) if f.endswith(".parquet"))
    landing = os.path.join(base, "arrivals")
    os.makedirs(landing)
    runners = {
        "landing": lambda s: streams.land_debts(spark, s, f"{base}/t", f"{base}/c"),
        "dedup": lambda s: streams.dedup_debt_lines(spark, s, f"{base}/t", f"{base}/c"),
        "months": lambda s: streams.registrations_by_month(spark, s, f"{base}/t", f"{base}/c"),
        "balance": lambda s: streams.balance_by_type(spark, feeds, s, f"{base}/t", f"{base}/c"),
        "latest": lambda s: streams.latest_status(spark, s, f"{base}/t", f"{base}/c"),
    }
    for batch in (files[:3], files[3:]):
        for name in batch:
            os.link(os.path.join(source, name), os.path.join(landing, name))
        result = runners[job](streams.debt_stream(spark, landing, max_files_per_trigger=2))
    got = rows_of(result)
    expected = {
        "landing": lambda: streams.with_parsed_dates(feeds.debts),
        "dedup": lambda: feeds.debts.dropDuplicates(["file_line"]),
        "months": lambda: None,
        "balance": lambda: reports.balance_by_debt_type(spark, feeds),
        "latest": lambda: versions.latest_certificate_version(feeds),
    }[job]()
    if expected is None:
        parsed = streams.with_parsed_dates(feeds.debts).where(F.col("data_cadastro").isNotNull())
        expected = parsed.groupBy(F.year("data_cadastro").alias("a"),
                                  F.month("data_cadastro").alias("m")).count()
    assert same_rows(got, rows_of(expected))


def test_recovery_model_ranks_held_out_certificates(spark, small_dir):
    from arrecada.plans import model
    feeds = read_feeds(spark, small_dir)
    scored = model.recovery_probability_model(spark, feeds)
    assert scored.count() == feeds.debts.select("numCDA").distinct().count()
    assert scored.where((F.col("prob_paga") < 0) | (F.col("prob_paga") > 1)).count() == 0
    assert model.holdout_auc(scored) > 0.7


def test_missing_feed_fails_before_any_work(spark, small_dir):
    from pyspark.errors import AnalysisException
    folder = _scratch()
    for name in ("debts", "recovery_scores", "debtor_links", "people", "companies", "debt_types"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    with pytest.raises(AnalysisException):
        read_feeds(spark, folder)


def test_command_line_lists_and_runs_jobs(spark, small_dir, capsys):
    from arrecada.__main__ import job_names, main
    assert "cumulative_balance_curve" in job_names() and "refresh_warehouse" in job_names()
    out = os.path.join(_scratch(), "out")
    assert main(["enrolments_by_year", small_dir, "--out", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == reports.enrolments_by_year(
        spark, read_feeds(spark, small_dir)).count()


def test_debt_feed_stream_reads_a_folder_feed(spark, small_dir):
    folder = _scratch()
    spark.read.parquet(f"{small_dir}/debts.parquet").repartition(3).write.parquet(
        f"{folder}/debts.parquet")
    base = _scratch()
    landed = streams.land_debts(spark, streams.debt_feed_stream(spark, folder),
                                f"{base}/t", f"{base}/c")
    assert landed.count() == spark.read.parquet(f"{small_dir}/debts.parquet").count()


def test_co_debtor_groups_match_union_find_on_delivery(spark, small_dir):
    feeds = read_feeds(spark, small_dir)
    links = [(r[0], r[1]) for r in feeds.debtor_links.select("numCDA", "idPessoa").collect()
             if r[1] is not None]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for cert, person in links:
        find(person)
        if cert in first:
            a, b = find(first[cert]), find(person)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[cert] = person
    members = {}
    for person in parent:
        members.setdefault(find(person), []).append(person)
    expected = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r[0]: (r[1], r[2]) for r in rows_of(debtors.co_debtor_groups(spark, feeds))}
    assert got == expected


def _land_batches(spark, batches):
    """Write each batch of made-up debt rows as its own file in a fresh landing folder."""
    from arrecada.sources.feeds import FEED_SCHEMAS
    folder = os.path.join(_scratch(), "arrivals")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, FEED_SCHEMAS["debts"]).coalesce(1).write.parquet(
            f"{folder}/batch={i}")
    return folder


def test_stream_dedup_drops_copies_arriving_later(spark):
    # Made-up lines: line 2 is delivered again in the second batch.
    first = [(1, 2020, 1, 3, 10.0, "2020-01-01", "2020-02-01", 1, 1),
             (2, 2020, 1, 3, 20.0, "2020-01-01", "2020-02-01", 1, 2)]
    second = [(2, 2020, 1, 3, 20.0, "2020-01-01", "2020-02-01", 1, 2),
              (1, 2020, 1, 13, 0.0, "2020-01-01", "2020-03-01", 1, 3)]
    folder = _land_batches(spark, [first, second])
    base = _scratch()
    out = streams.dedup_debt_lines(spark, streams.debt_stream(spark, folder, max_files_per_trigger=1),
                                   f"{base}/t", f"{base}/c")
    assert sorted(r[8] for r in rows_of(out)) == [1, 2, 3]


def test_stream_latest_status_ignores_late_older_dates(spark):
    # Made-up lines: line 5 arrives last but carries an older status date than line 4.
    first = [(7, 2020, 1, 3, 10.0, "2020-01-01", "2021-06-01", 1, 4)]
    second = [(7, 2020, 1, 13, 0.0, "2020-01-01", "2019-01-01", 1, 5),
              (8, 2020, 1, 3, 5.0, "2020-01-01", "junk", 1, 6)]
    folder = _land_batches(spark, [first, second])
    base = _scratch()
    out = streams.latest_status(spark, streams.debt_stream(spark, folder, max_files_per_trigger=1),
                                f"{base}/t", f"{base}/c")
    got = {r[0]: (r[1], r[2]) for r in rows_of(out)}
    assert got == {7: (4, 3), 8: (6, 3)}


def test_search_pattern_keeps_wildcards_and_drops_stray_backslashes():
    from arrecada.plans.search import like_pattern
    assert like_pattern("taxa") == "%taxa%"
    assert like_pattern("_SS") == "%_SS%"
    assert like_pattern(r"\a") == "%a%"
    assert like_pattern(r"50\%") == r"%50\%%"


def test_command_line_search_and_lookup(spark, small_dir):
    from arrecada.__main__ import main
    out = os.path.join(_scratch(), "page")
    assert main(["search", small_dir, "--natureza", "taxa", "--sort-by", "valor",
                 "--sort-order", "asc", "--limit", "7", "--out", out, "--format", "json"]) == 0
    from arrecada.plans import search
    expected = rows_of(search.search_debts(spark, read_feeds(spark, small_dir), natureza="taxa",
                                           sort_by="valor", sort_order="asc", limit=7))
    assert spark.read.json(out).count() == len(expected)
    found = os.path.join(_scratch(), "debtor")
    assert main(["debtor", small_dir, "--numCDA", "1000000000004", "--out", found]) == 0
    assert spark.read.parquet(found).count() <= 1
