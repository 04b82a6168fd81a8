"""One entry point per job: each takes a session and the folder holding the
seven feeds (``{feeds_dir}/{feed}.parquet``) and returns a DataFrame.

These are the functions a scheduler or a notebook calls; the plans they wrap
take DataFrames and can be reused on any source.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrecada.functions import dates
from arrecada.plans import (
    curves, debtors, deliveries, dimensions, exports, fact, liability, model, names, quality, reports,
    search, served, versions, warehouse)
from arrecada.session import fresh_path
from arrecada.sources.csv import read_feeds_csv
from arrecada.sources.feeds import read_feeds
from arrecada.streaming import debts as debt_streams

log = logging.getLogger(__name__)


def debt_type_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Debt type dimension."""
    return dimensions.debt_type_dimension(read_feeds(spark, feeds_dir))


def status_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Certificate status dimension."""
    return dimensions.status_dimension(read_feeds(spark, feeds_dir))


def debtor_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Debtor dimension."""
    return dimensions.debtor_dimension(read_feeds(spark, feeds_dir))


def debtor_master_records(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One master record per person id."""
    return dimensions.debtor_master_records(read_feeds(spark, feeds_dir))


def calendar_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Calendar dimension."""
    return dimensions.calendar_dimension(spark, read_feeds(spark, feeds_dir))


def debt_date_parsing(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Parsed dates of every debt row."""
    return dimensions.debt_date_parsing(read_feeds(spark, feeds_dir))


def debt_categories(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Tax category of every debt type."""
    return dimensions.debt_categories(read_feeds(spark, feeds_dir))


def type_name_groups(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Type ids sharing one name."""
    return dimensions.type_name_groups(read_feeds(spark, feeds_dir))


def debt_fact(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Debt fact with dense keys."""
    return fact.debt_fact(spark, read_feeds(spark, feeds_dir))


def _writing(name: str, module):
    """A job that writes to ``target``, or to a fresh folder of the work folder without one."""
    plan = getattr(module, name)

    def job(spark: SparkSession, feeds_dir: str, target: str | None = None) -> DataFrame:
        return plan(spark, read_feeds(spark, feeds_dir), target)

    job.__name__ = name
    job.__doc__ = plan.__doc__
    return job


def _report(name: str, module=reports):
    plan = getattr(module, name)

    def job(spark: SparkSession, feeds_dir: str) -> DataFrame:
        return plan(spark, read_feeds(spark, feeds_dir))

    job.__name__ = name
    job.__doc__ = plan.__doc__
    return job


count_by_debt_type = _report("count_by_debt_type")
balance_by_debt_type = _report("balance_by_debt_type")
enrolments_by_year = _report("enrolments_by_year")
year_over_year_enrolments = _report("year_over_year_enrolments")
enrolments_by_year_and_type = _report("enrolments_by_year_and_type")
status_distribution = _report("status_distribution")
status_distribution_by_year = _report("status_distribution_by_year")
balance_by_status = _report("balance_by_status")
type_status_counts = _report("type_status_counts")
balance_by_category = _report("balance_by_category")
balance_by_category_and_age = _report("balance_by_category_and_age")
negative_balance_by_type = _report("negative_balance_by_type")
collection_phase_summary = _report("collection_phase_summary")
balance_size_bands = _report("balance_size_bands")
recovery_score_bands = _report("recovery_score_bands")
recovery_score_calibration = _report("recovery_score_calibration")
expected_recovery_by_type = _report("expected_recovery_by_type")
recovery_by_collection_phase = _report("recovery_by_collection_phase")
registrations_by_month = _report("registrations_by_month")
registrations_by_weekday = _report("registrations_by_weekday")
full_balance_curve = _report("full_balance_curve", curves)
cumulative_balance_curve = _report("cumulative_balance_curve", curves)
gini_by_category = _report("gini_by_category", curves)
top_share_by_category = _report("top_share_by_category", curves)
approx_balance_quantiles_by_category = _report("approx_balance_quantiles_by_category", curves)
approx_balance_curve = _report("approx_balance_curve", curves)
person_type_breakdown = _report("person_type_breakdown", debtors)
debtor_portfolio_summary = _report("debtor_portfolio_summary", debtors)
top_debtors_by_balance = _report("top_debtors_by_balance", debtors)
certificates_of_debtor = _report("certificates_of_debtor", debtors)
approx_distinct_debtors_by_type = _report("approx_distinct_debtors_by_type", debtors)
co_debtor_groups = _report("co_debtor_groups", debtors)
debtor_group_exposure = _report("debtor_group_exposure", debtors)


def co_debtor_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct debtors and link rows per certificate."""
    return debtors.co_debtor_counts(read_feeds(spark, feeds_dir))


def shared_document_debtors(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Documents held by several debtor members."""
    return debtors.shared_document_debtors(read_feeds(spark, feeds_dir))


search_debts_default = _report("search_debts_default", search)
search_debts_filtered = _report("search_debts_filtered", search)
search_debts_by_number = _report("search_debts_by_number", search)
search_debts_balance_page = _report("search_debts_balance_page", search)
search_debts_by_type_name = _report("search_debts_by_type_name", search)
debtor_of_certificate = _report("debtor_of_certificate", search)
certificate_debtors = _report("certificate_debtors", search)


def _feed_check(name: str, module):
    plan = getattr(module, name)

    def job(spark: SparkSession, feeds_dir: str) -> DataFrame:
        return plan(read_feeds(spark, feeds_dir))

    job.__name__ = name
    job.__doc__ = plan.__doc__
    return job


fact_fanout_by_certificate = _feed_check("fact_fanout_by_certificate", quality)
certificates_without_debtor = _feed_check("certificates_without_debtor", quality)
unmatched_debt_codes = _feed_check("unmatched_debt_codes", quality)
orphan_feed_rows = _feed_check("orphan_feed_rows", quality)
duplicate_certificate_report = _feed_check("duplicate_certificate_report", quality)
latest_certificate_version = _feed_check("latest_certificate_version", versions)
certificate_history = _feed_check("certificate_history", versions)
open_certificates_by_month = _feed_check("open_certificates_by_month", versions)
balance_movement_by_year = _feed_check("balance_movement_by_year", versions)
unpaid_share_by_age = _feed_check("unpaid_share_by_age", versions)
debt_row_validation = _report("debt_row_validation", quality)
certificate_upsert_by_arrival = _writing("certificate_upsert_by_arrival", versions)
integrity_audit = _report("integrity_audit", warehouse)
refresh_warehouse = _writing("refresh_warehouse", warehouse)
flat_debt_export = _writing("flat_debt_export", exports)
report_json_export = _writing("report_json_export", exports)
feed_csv_ingest = _report("feed_csv_ingest", exports)


def _stream_job(name: str, run, needs_feeds: bool = False):
    """A stream with its table and its progress under ``target``; run with the same target
    again, it resumes where it stopped.  Without one it starts afresh."""
    def job(spark: SparkSession, feeds_dir: str, target: str | None = None) -> DataFrame:
        base = target or fresh_path(spark, name)
        stream = debt_streams.debt_feed_stream(spark, feeds_dir)
        args = (read_feeds(spark, feeds_dir),) if needs_feeds else ()
        return run(spark, *args, stream, f"{base}/table", f"{base}/checkpoint")

    job.__name__ = name
    job.__doc__ = run.__doc__
    return job


streaming_debt_landing = _stream_job("streaming_debt_landing", debt_streams.land_debts)
streaming_debt_dedup = _stream_job("streaming_debt_dedup", debt_streams.dedup_debt_lines)
streaming_registrations_by_month = _stream_job(
    "streaming_registrations_by_month", debt_streams.registrations_by_month)
streaming_balance_by_type = _stream_job(
    "streaming_balance_by_type", debt_streams.balance_by_type, needs_feeds=True)
streaming_latest_status = _stream_job("streaming_latest_status", debt_streams.latest_status)
recovery_probability_model = _report("recovery_probability_model", model)


def _published(spark: SparkSession, feeds_dir: str) -> served.Warehouse:
    """A warehouse published from the feeds for this run."""
    target = fresh_path(spark, "warehouse")
    warehouse.refresh_warehouse(spark, read_feeds(spark, feeds_dir), target)
    return served.open_warehouse(spark, target)


def warehouse_served_reports(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The summary reports, answered from a warehouse published for this run."""
    return served.report_figures(_published(spark, feeds_dir))


def search_debts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every search in ``search_requests``, answered from a warehouse published for this run.

    Rejected requests are logged with the argument at fault.
    """
    requests = spark.read.parquet(f"{feeds_dir}/search_requests.parquet")
    answers, rejected = served.answer_requests(_published(spark, feeds_dir), requests)
    for row in rejected.toLocalIterator():
        log.warning("search request %s rejected: %s", row["request_id"], row["reason"])
    return answers


def load_source_files(spark: SparkSession, files_dir: str, target: str | None = None,
                      files: Mapping[str, str] | None = None, find_layouts: bool = False) -> DataFrame:
    """Publish the warehouse at ``target`` from the seven feeds as CSV files, with or without
    line numbers (``{files_dir}/{feed}``, or named by ``files``); return its fact rows with their names.

    With ``find_layouts`` each date column of the debts may be written in a
    layout of its own, which is found, logged and then read alone.
    """
    feeds = read_feeds_csv(spark, files_dir, files)
    if find_layouts:
        layouts = dates.found_layouts(feeds.debts, ["datCadastramento", "DatSituacao"])
        for column, layout in layouts.items():
            log.info("%s is written as %s", column, layout)
        feeds = feeds.replace(debts=feeds.debts.withColumns(
            {column: dates.as_iso_text(F.col(column), layout) for column, layout in layouts.items()}))
    target = target or fresh_path(spark, "warehouse")
    warehouse.refresh_warehouse(spark, feeds, target)
    return served.named_fact(served.open_warehouse(spark, target))


def update_warehouse(spark: SparkSession, feeds_dir: str, target: str | None = None) -> DataFrame:
    """Apply a further delivery of the feeds to the warehouse at ``target``, or start it there.

    The folder's name identifies the delivery, which is applied only once.
    Returns the rows of each table.
    """
    target = target or fresh_path(spark, "delivered-warehouse")
    manifest = deliveries.apply_delivery(spark, target, read_feeds(spark, feeds_dir), feeds_dir.rstrip("/"))
    return reduce(DataFrame.unionAll, [
        table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name, table in deliveries.open_version(spark, manifest).items()])


def balance_split_among_debtors(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every certificate's current balance, split to the cent among all who answer for it."""
    return liability.balance_split_among_debtors(
        read_feeds(spark, feeds_dir), spark.read.parquet(f"{feeds_dir}/liability_shares.parquet"))


def debtor_name_matches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Registered persons whose names are nearest to the names in ``name_lookups``."""
    return names.debtor_name_matches(
        read_feeds(spark, feeds_dir), spark.read.parquet(f"{feeds_dir}/name_lookups.parquet"))
