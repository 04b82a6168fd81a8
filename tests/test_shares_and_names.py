"""Balances split among debtors, persons found by name, and dates in unknown layouts."""
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from arrecada import jobs
from arrecada.functions import dates
from arrecada.operators import numbering
from arrecada.plans import liability, names
from tests.helpers import golden_feeds, make_feeds, rows_of, same_rows, sql_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_split_balances_equal_sql(spark, request, folder):
    feeds_dir = request.getfixturevalue(folder)
    split = rows_of(jobs.balance_split_among_debtors(spark, feeds_dir))
    assert same_rows(split, sql_rows(feeds_dir, liability.BALANCE_SPLIT_AMONG_DEBTORS_SQL, "liability_shares"))


def test_left_over_cents_of_a_certificate_with_many_persons(spark, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_RANGE", 50)
    monkeypatch.setattr(numbering.range_count, "__defaults__", (50,))  # several ranges, as with many persons
    draw, balance = random.Random(13), 98765.43
    # Made-up units of one certificate with a negative balance; most have the same area.
    units = [(1, person if person else None, draw.choice([50, 50, 50, 70, 0]), line)
             for line, person in enumerate(draw.choices(range(300), k=500))]
    feeds = make_feeds(spark, debts=[(1, 2020, 1, 3, -balance, "2020-01-01", None, 1, 1)])
    shares = spark.createDataFrame(units, "numCDA long, idPessoa long, areaUnidade int, file_line long")
    found = {r.idPessoa: r.valor for r in liability.balance_split_among_debtors(feeds, shares).collect()}

    weight = defaultdict(int)
    for _, person, area, _ in units:
        weight[person] += area
    cents, total = 9876543, sum(weight.values())
    exact = {p: Fraction(cents * w, total) for p, w in weight.items() if w}
    whole = {p: int(part) for p, part in exact.items()}
    by_cut = sorted(exact, key=lambda p: (whole[p] - exact[p], p is None, p))
    for p in by_cut[:cents - sum(whole.values())]:
        whole[p] += 1
    assert {p: int(-v * 100) for p, v in found.items()} == whole


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_by_comparing_all(spark):
    draw = random.Random(14)
    word = lambda least, most: "".join(draw.choices("AB C", k=draw.randrange(least, most)))
    registered = {word(1, 9) for _ in range(250)} | {word(30, 34) for _ in range(50)}

    def mistyped(name):
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(name) + 1)
            name = name[:at] + draw.choice(["", "A", "É"]) + name[at + draw.randrange(2):]
        return name

    typed = {mistyped(name) for name in registered} - {""}
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "name string")
    found = {tuple(r) for r in names.near_names(frame(typed), frame(registered)).collect()}
    assert found == {(a, b, edits(a, b)) for a in typed for b in registered if edits(a, b) <= 2}


def test_names_are_compared_without_accents_case_and_spaces(spark):
    # Made-up persons and lookups.
    feeds = golden_feeds(spark, people=[(1, "João  da Silva", 1, 1), (2, "JOAO DA SILVA", 2, 2), (3, None, 3, 3),
                                        (4, "Joana da Silva", 4, 4), (5, " ", 5, 5)], companies=[])
    lookups = spark.createDataFrame([(1, " joão da silva"), (2, "Joan da Silva"), (3, None), (4, " "),
                                     (5, "Nobody Near")], "lookup_id long, nome string")
    found = sorted((r.lookup_id, r.idpessoa, r.distancia) for r in names.debtor_name_matches(feeds, lookups).collect())
    assert found == [(1, 1, 0), (1, 2, 0), (2, 1, 1), (2, 2, 1), (2, 4, 1)]


def test_date_layouts_are_found_per_column(spark):
    rows = spark.createDataFrame([("03/04/2020", "2020-04-03", "12/31/2020"), (" 25/12/2021 10:00:00", "N/D", "01/02/2020"),
                                  ("2020-01-01", None, None), ("31/02/2020", "2020-04-05", "")], "a string, b string, c string")
    layouts = dates.found_layouts(rows, ["a", "b", "c"])
    assert layouts == {"a": "DD/MM/YYYY", "b": "YYYY-MM-DD", "c": "MM/DD/YYYY"}
    read = rows.select(*[dates.parse_date_text(dates.as_iso_text(F.col(c), of)).alias(c) for c, of in layouts.items()])
    assert rows_of(read) == [("2020-04-03", "2020-04-03", "2020-12-31"), ("2021-12-25", None, "2020-01-02"),
                             (None, None, None), (None, "2020-04-05", None)]
    assert dates.found_layouts(rows.where("false"), ["a"]) == {"a": "YYYY-MM-DD"}


def test_balances_and_parts_are_worked_out_once(spark, small_dir):
    plan = jobs.balance_split_among_debtors(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "DatSituacao" not in plan and "areaUnidade" not in plan
