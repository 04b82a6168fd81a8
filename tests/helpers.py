"""Shared test helpers: DuckDB over the same feeds, row normalisation, made-up feeds."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
from pyspark.sql import SparkSession

from arrecada.sources.feeds import FEED_NAMES, FEED_SCHEMAS, Feeds


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()[:10]
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def sql_rows(feeds_dir: str, sql: str, *others: str) -> list[tuple]:
    con = duckdb.connect()
    for name in (*FEED_NAMES, *others):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{feeds_dir}/{name}.parquet'")
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=repr) == sorted(b, key=repr)


def make_feeds(spark: SparkSession, **tables: list[tuple]) -> Feeds:
    """Feeds from literal rows in each feed's column order; missing feeds are empty."""
    frames = {name: spark.createDataFrame(tables.get(name, []), FEED_SCHEMAS[name])
              for name in FEED_NAMES}
    return Feeds(**frames)


# Made-up delivery used by the edge tests: six certificates, hand-checked results.
TYPES = [(0, "Sem Cadastro", None, 1), (1, "IPTU/Taxas - Casa", None, 2),
         (2, "IPTU/Taxas - Casa", None, 3), (3, "iptu terreno", None, 4), (4, "ISS", None, 5),
         (5, "ISS - Multa", None, 6), (6, "ITBI", None, 7), (7, "ITBI - Multa", None, 8),
         (8, "MULTA de Trânsito", None, 9), (9, "Taxa de Feira", None, 10),
         (10, "Sobretaxa Portuária", None, 11), (11, "Permissão de Quiosque", None, 12),
         (4, "ISS (dup)", None, 13)]
STATUSES = [(2, "Cancelada", None, None, None, None, 1), (3, "Cobrança", None, None, None, None, 2),
            (13, "Paga", None, None, None, None, 3), (14, "Paga por Acordo", None, None, None, None, 4),
            (3, "Cobrança (dup)", None, None, None, None, 5)]
DEBTS = [(101, 2020, 1, 3, 100.0, "2020-02-27", "2020-03-01", 1, 1),
         (102, 2020, 2, 13, 300.0, "2020-02-28", "2020-03-02", 1, 2),
         (103, 2021, 1, 14, -50.0, "invalid", None, 1, 3),
         (104, 2021, 7, 2, 80.0, "2020-02-29", "2020-02-29", 1, 4),
         (105, 2022, 12, 3, 40.0, "2020-03-01", "2020-03-01", 1, 5),
         (106, 2022, 4, 77, None, "2020-03-01", "2020-03-01", 1, 6)]
SCORES = [(101, 0.9, 1), (102, 0.5, 2)]
LINKS = [(101, 10, 1), (102, 20, 2), (102, 30, 3), (103, 40, 4), (105, 10, 5), (106, 10, 6)]
PEOPLE = [(10, "Ana", 123456789, 1), (20, "Bia", None, 2), (10, "Ana bis", 1, 3), (50, "Caio", 5, 4)]
COMPANIES = [(30, "Delta Ltda", 11222333000144, 1), (10, "Eco SA", 9, 2)]


def golden_feeds(spark: SparkSession, **overrides: list[tuple]) -> Feeds:
    tables = dict(debts=DEBTS, recovery_scores=SCORES, debtor_links=LINKS, people=PEOPLE,
                  companies=COMPANIES, debt_types=TYPES, debt_statuses=STATUSES)
    tables.update(overrides)
    return make_feeds(spark, **tables)
