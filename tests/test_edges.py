"""Edge semantics on a small made-up delivery, checked by hand or by brute force."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arrecada.functions.dates import parse_date_text
from arrecada.functions.money import magnitude_band, python_round2, to_cents
from arrecada.operators.components import connected_components
from arrecada.operators.ntile import ntile_buckets
from arrecada.operators.numbering import dense_number, exclusive_prefix_sum
from arrecada.plans import debtors, dimensions, fact, reports, search
from tests.helpers import golden_feeds, make_feeds, rows_of, same_rows


def test_debtor_dimension_first_record_wins(spark):
    dim = dimensions.debtor_dimension(golden_feeds(spark)).orderBy("id_devedor_sk")
    assert rows_of(dim) == [(1, 10, "Ana", "123456789", "PF"), (2, 20, "Bia", None, "PJ"),
                            (3, 30, "Delta Ltda", "11222333000144", "PJ"),
                            (4, 40, "Não Identificado", None, "PJ")]


def test_fact_multiplies_co_debtors_and_keeps_every_debt(spark):
    rows = rows_of(fact.debt_fact(spark, golden_feeds(spark)).orderBy("id_divida_ativa"))
    assert [r[0] for r in rows] == list(range(1, 8))
    assert [r[1] for r in rows] == [101, 102, 102, 103, 104, 105, 106]
    by_id = {r[0]: r for r in rows}
    assert by_id[4][5] == -1 and by_id[4][10] is True        # bad date, negative flag
    assert by_id[5][2] is None                               # unlinked, no null member
    assert by_id[6][3] is None and by_id[7][4] is None       # unknown type, unknown status


def test_null_person_id_becomes_member_for_unlinked_debts(spark):
    feeds = golden_feeds(spark, debtor_links=[(101, 10, 1), (999, None, 2)])
    dim = rows_of(dimensions.debtor_dimension(feeds))
    null_sk = [r[0] for r in dim if r[1] is None][0]
    facts = rows_of(fact.debt_fact(spark, feeds).where(F.col("num_cda_nk") == 104))
    assert facts[0][2] == null_sk


def test_repeated_score_doubles_fact_rows(spark):
    feeds = golden_feeds(spark, recovery_scores=[(101, 0.9, 1), (101, 0.9, 1), (101, 0.2, 2)])
    count = dict(rows_of(reports.count_by_debt_type(spark, feeds)))
    assert count["IPTU/Taxas - Casa"] == 3 + 2 + 1
    total = fact.debt_fact(spark, feeds).where(F.col("num_cda_nk") == 101).count()
    assert total == 3


def test_golden_search_page_and_lookup(spark):
    feeds = golden_feeds(spark)
    page = rows_of(search.search_debts(spark, feeds, sort_by="valor", limit=2, offset=1,
                                       as_of_year=2025))
    assert page == [(102, 300.0, 5, 13, "IPTU/Taxas - Casa", 0.5),
                    (101, 100.0, 5, 3, "IPTU/Taxas - Casa", 0.9)]
    assert rows_of(search.debtor_of_certificate(spark, feeds, 101)) == [("Ana", "PF", "123456789")]
    assert rows_of(search.debtor_of_certificate(spark, feeds, 102)) == [("Bia", "PJ", None)]
    assert rows_of(search.debtor_of_certificate(spark, feeds, 104)) == []
    assert rows_of(search.debtor_of_certificate(spark, feeds, 999)) == []


def test_search_arguments_are_checked(spark):
    feeds = golden_feeds(spark)
    for bad in (dict(limit=0), dict(limit=501), dict(offset=-1), dict(numCDA="abc")):
        with pytest.raises(ValueError):
            search.search_debts(spark, feeds, **bad)
    assert len(rows_of(search.search_debts(spark, feeds, natureza="_TBI"))) == 1
    assert rows_of(search.search_debts(spark, feeds, natureza="_SS")) == []
    assert rows_of(search.search_debts(spark, feeds, natureza="transito")) == []
    assert len(rows_of(search.search_debts(spark, feeds, natureza=""))) == 5


def test_search_pages_are_disjoint_and_complete(spark, small_dir):
    from arrecada.sources.feeds import read_feeds
    feeds = read_feeds(spark, small_dir)
    whole = rows_of(search.search_debts(spark, feeds, sort_by="valor", limit=500))
    pages = []
    for offset in range(0, 500, 100):
        pages += rows_of(search.search_debts(spark, feeds, sort_by="valor", limit=100,
                                             offset=offset))
    assert pages == whole


def test_date_texts(spark):
    texts = [" 2019-02-09 ", "2012-12-05 21:59:27", "2012-12-05T21:59:27", "05/03/2019",
             "2019-02-30", "1500-01-01", "9999-01-01", "2206-05-01", "N/D", "", None,
             "1678-01-01", "2261-12-31", "2019-02-28 25:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in rows_of(df.select(parse_date_text(F.col("t"))))]
    assert got == ["2019-02-09", "2012-12-05", "2012-12-05", None, None, None, None,
                   "2206-05-01", None, None, None, "1678-01-01", "2261-12-31", None]


def test_calendar_keeps_last_day_and_weekday(spark):
    feeds = golden_feeds(spark, debts=[(1, 2020, 1, 3, 1.0, "2020-01-01 15:00:00",
                                        "2020-01-03 09:00:00", 1, 1)])
    cal = rows_of(dimensions.calendar_dimension(spark, feeds).orderBy("id_tempo_sk"))
    assert [r[0] for r in cal] == [-1, 20200101, 20200102, 20200103]
    assert cal[0][5] == "Desconhecido" and cal[1][5] == "Wednesday"


def test_money_rounding_and_bands(spark):
    df = spark.createDataFrame([(1.005,), (-0.004,), (2.675,), (None,)], "v double")
    assert [r[0] for r in rows_of(df.select(to_cents(F.col("v"))))] == [1.01, 0.0, 2.68, None]
    bands = spark.createDataFrame([(Decimal("0.01"),), (Decimal("999.99"),), (Decimal("1000.00"),)],
                                  "v decimal(18,2)")
    assert [r[0] for r in rows_of(bands.select(magnitude_band(F.col("v"))))] == [-2, 2, 3]


def test_python_rounding_matches_python(spark):
    rng = random.Random(7)
    pairs = [(1, 32)] + [(rng.randint(0, 400), rng.randint(1, 400)) for _ in range(3000)]
    pairs = [(c, t) for c, t in pairs if c <= t]
    df = spark.createDataFrame(pairs, "c long, t long")
    got = rows_of(df.select(python_round2(F.col("c").cast("double") / F.col("t") * 100.0)))
    assert [g[0] for g in got] == [round(c / t * 100, 2) for c, t in pairs]


def test_ntile_matches_brute_force(spark):
    rng = random.Random(3)
    values = [("a", Decimal(rng.choice([1, 2, 2, 3, 5, 8, 13])) + Decimal("0.25"))
              for _ in range(457)] + [("b", Decimal(v)) for v in (5, 1, 3)]
    df = spark.createDataFrame(values, "g string, v decimal(18,2)")
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows_of(ntile_buckets(df, "g", "v"))}
    expected = {}
    for g in ("a", "b"):
        vs = sorted(v for k, v in values if k == g)
        n = len(vs)
        z, m = divmod(n, 100)
        pos = 0
        for b in range(1, min(n, 100) + 1):
            size = z + 1 if b <= m else z
            chunk = vs[pos:pos + size]
            pos += size
            expected[(g, b)] = (len(chunk), float(sum(chunk)))
    assert got == expected


def test_prefix_sums_split_ranges_and_hot_group(spark):
    rows = [(1 if i % 3 else 2, i, i % 5) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "g long, o long, v long")
    out = exclusive_prefix_sum(df, "o", "v", "before", groups=["g"], bounds=[250.0, 900.0, 1500.0])
    got = {r[1]: r[3] for r in out.collect()}
    running = {}
    for g, o, v in rows:
        assert got[o] == running.get(g, 0)
        running[g] = running.get(g, 0) + v
    numbered = dense_number(df, "o", "n", bounds=[10.0, 1000.0])
    assert sorted(r[0] for r in numbered.select("n").collect()) == list(range(1, 2001))


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randint(1, 300), rng.randint(1, 300)) for _ in range(250)] + [(i, i + 1) for i in range(400, 460)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    expected = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = dict(connected_components(spark, df).collect())
    assert got == expected


def test_co_debtor_groups_chain_through_certificates(spark):
    links = [(1, 5, 1), (1, 7, 2), (2, 7, 3), (2, 9, 4), (3, 4, 5), (4, None, 6), (5, 9, 7)]
    feeds = golden_feeds(spark, debtor_links=links,
                         debts=[(1, 2020, 1, 3, 10.0, "2020-01-01", None, 1, 1),
                                (2, 2020, 1, 3, 20.0, "2020-01-01", None, 1, 2),
                                (2, 2020, 1, 3, 25.0, "2020-01-01", None, 1, 3)])
    groups = sorted(rows_of(debtors.co_debtor_groups(spark, feeds)))
    assert groups == [(4, 4, 1), (5, 5, 3), (7, 5, 3), (9, 5, 3)]
    exposure = sorted(rows_of(debtors.debtor_group_exposure(spark, feeds)))
    assert exposure == [(4, 1, 1, None), (5, 3, 3, 35.0)]


def test_fact_keys_do_not_depend_on_range_count(spark, small_dir):
    from arrecada.sources.feeds import read_feeds
    from tests.helpers import same_rows, sql_rows
    feeds = read_feeds(spark, small_dir)
    dims = fact.build_dimensions(spark, feeds)
    many = fact.Dimensions(types=dims.types, statuses=dims.statuses,
                           debtors=dimensions.debtor_dimension(feeds, rows_per_range=97))
    split = rows_of(fact.debt_fact(spark, feeds, many, rows_per_range=113))
    assert same_rows(split, sql_rows(small_dir, fact.DEBT_FACT_SQL))


def test_ntile_with_value_ranges_matches_single_range(spark):
    rng = random.Random(5)
    values = [(rng.choice("xyz"), Decimal(rng.randint(1, 5000)) / 100) for _ in range(3000)]
    df = spark.createDataFrame(values, "g string, v decimal(18,2)")
    one = sorted(rows_of(ntile_buckets(df, "g", "v")))
    split = sorted(rows_of(ntile_buckets(df, "g", "v", bounds=[3.5, 10.0, 17.25, 30.0, 44.0])))
    assert one == split


def test_lookup_of_unlinked_certificate_uses_null_member(spark):
    feeds = golden_feeds(spark, debtor_links=[(101, 10, 1), (999, None, 2)])
    assert rows_of(search.debtor_of_certificate(spark, feeds, 104)) == [
        ("Não Identificado", "PJ", None)]
    assert rows_of(search.debtor_of_certificate(spark, feeds, 101)) == [("Ana", "PF", "123456789")]
    assert rows_of(search.debtor_of_certificate(spark, feeds, 999)) == []


def test_fact_splits_hot_copied_lines_into_blocks(spark):
    from tests.helpers import DEBTS, SCORES
    # Made-up hot rows: one debt line delivered seven times, one score line twice.
    debts = DEBTS + [DEBTS[1]] * 6
    scores = SCORES + [SCORES[1]]
    feeds = golden_feeds(spark, debts=debts, recovery_scores=scores)
    plain = rows_of(fact.debt_fact(spark, feeds).orderBy("id_divida_ativa"))
    blocked = rows_of(fact.debt_fact(spark, feeds, copies_per_block=2).orderBy("id_divida_ativa"))
    assert blocked == plain
    assert [r[0] for r in plain] == list(range(1, len(plain) + 1))
    assert sum(1 for r in plain if r[1] == 102) == 7 * 2 * 2


def test_distinct_debtors_reads_zero_for_types_without_debtors(spark):
    feeds = golden_feeds(spark, debtor_links=[(101, 10, 1)])
    got = dict(rows_of(debtors.approx_distinct_debtors_by_type(spark, feeds)))
    assert got == {"IPTU/Taxas - Casa": 1.0, "ITBI - Multa": 0.0, "ISS": 0.0}


def test_certificates_with_many_lines_are_joined_in_pieces(spark):
    # Made-up certificates: one with many scores and links, one with neither, one with one link.
    feeds = make_feeds(
        spark, debts=[(n, 2020, 1, 3, 1.0 * n, "2020-01-01", None, 1, line) for n, line in
                      ((1, 1), (2, 2), (1, 3), (3, 4), (1, 3))],
        recovery_scores=[(1, i / 10, i) for i in range(1, 10)] + [(1, 0.1, 1)],
        debtor_links=[(1, i % 4, i) for i in range(1, 13)] + [(3, 7, 13)])
    whole = fact.debt_fact(spark, feeds)
    pieces = fact.debt_fact(spark, feeds, lines_per_piece=4)
    assert len(rows_of(whole)) == 3 * 10 * 12 + 2
    assert same_rows(rows_of(pieces), rows_of(whole))
    split = fact._split_certificates(feeds, 13, 4)
    assert [tuple(r) for r in split.collect()] == [(1, 3, 3)]
    links = fact._in_pieces(feeds.debtor_links, split, "_l_piece", "file_line")
    assert links.select("numCDA", "_s_piece", "_l_piece").distinct().count() > 6


def test_certificates_are_counted_one_by_one_only_where_many_lines_meet(spark, monkeypatch):
    feeds = make_feeds(spark, recovery_scores=[(i, 0.5, i) for i in range(200)],
                       debtor_links=[(i, 7, i) for i in range(200)])
    monkeypatch.setattr(fact, "certificate_feed_counts", lambda _: pytest.fail("every certificate was counted"))
    assert fact._split_certificates(feeds, 200, 20) is None
