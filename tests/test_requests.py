"""Search requests answered from the warehouse, and jobs that write to a given target."""

import os
import random
import tempfile

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from arrecada import jobs
from arrecada.plans import search, shared_search
from arrecada.sources.feeds import read_feeds
from arrecada.sources.versioned import current_version
from tests.helpers import norm


@pytest.fixture(scope="module")
def warehouse_dir(spark, small_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="arrecada-test-"), "wh")
    jobs.refresh_warehouse(spark, small_dir, target)
    return target


def test_first_rows_of_a_search_by_sorting():
    draw, rows = random.Random(12), []
    for i in range(60_000):
        balance = draw.choice([None, None, draw.randrange(-50, 50)])
        rows.append((i, draw.randrange(9), balance, draw.randrange(2000, 2010), draw.randrange(4)))
    draw.shuffle(rows)
    for by_year, descending in ((True, True), (True, False), (False, True), (False, False)):
        search = shared_search.Search(7, first_year=2003, by_year=by_year, descending=descending, limit=50,
                                      offset=200, types=frozenset({1, 2}))
        first = shared_search.FirstRows(search)
        for start in range(0, len(rows), 7_000):
            ids, numbers, cents, years, types = zip(*rows[start:start + 7_000])
            batch = pa.record_batch({
                "id_divida_ativa": ids, "num_cda_nk": numbers, "valor_saldo": cents, "ano_inscricao": years,
                "id_natureza_sk": types, "id_situacao_sk": types, "prob_recuperacao": years})
            first.add(batch, {"num_cda_nk": np.array(numbers), "cents": np.array([c or 0 for c in cents]),
                              "ano_inscricao": np.array(years), "id_natureza_sk": np.array(types),
                              "known": np.array([c is not None for c in cents])})

        def order(row):
            value = row[3] if by_year else row[2]
            unknown = -1 if descending else 1
            return (unknown if value is None else 0, (-value if descending else value) if value is not None else 0, row[0])

        expected = sorted((r for r in rows if r[3] >= 2003 and r[4] in (1, 2)), key=order)[:250]
        assert [i for b in first.rows() for i in b["id_divida_ativa"].to_pylist()] == [r[0] for r in expected]


def test_refresh_replaces_the_warehouse_at_its_target(spark, small_dir, warehouse_dir):
    first = current_version(spark, warehouse_dir)
    jobs.refresh_warehouse(spark, small_dir, warehouse_dir)
    assert current_version(spark, warehouse_dir) > first


def test_stream_resumes_at_its_target(spark, small_dir):
    source, target = (tempfile.mkdtemp(prefix="arrecada-test-") for _ in range(2))
    debts = read_feeds(spark, small_dir).debts
    landing = f"{source}/debts.parquet"
    debts.where("file_line % 2 = 0").coalesce(1).write.parquet(landing)
    first = jobs.streaming_debt_landing(spark, source, target).count()
    debts.where("file_line % 2 = 1").coalesce(1).write.mode("append").parquet(landing)
    assert 0 < first < jobs.streaming_debt_landing(spark, source, target).count() == debts.count()
