"""Cases that once gave wrong rows or lost data."""
import random

import pytest
from pyspark.sql import functions as F

from arrecada.functions.money import to_cents
from arrecada.operators.components import connected_components
from arrecada.plans import reports, search
from arrecada.sources import versioned
from arrecada.sources.feeds import read_feed
from tests.helpers import golden_feeds


def test_debts_without_a_score_are_a_band_of_their_own(spark):
    bands = {r.faixa: r.quantidade for r in reports.recovery_score_bands(spark, golden_feeds(spark)).collect()}
    assert bands == {9: 1, 5: 2, None: 4}


def test_a_node_with_two_parents_joins_their_groups(spark):
    edges = spark.createDataFrame([(9, 5), (9, 7)], "src long, dst long")
    assert {tuple(r) for r in connected_components(spark, edges).collect()} == {(5, 5), (7, 5), (9, 5)}


@pytest.mark.parametrize("seed", range(3))
def test_components_of_random_graphs(spark, seed):
    draw = random.Random(seed)
    pairs = [(draw.randrange(60), draw.randrange(60)) for _ in range(45)]
    label = {n: n for pair in pairs for n in pair if pair[0] != pair[1]}
    for _ in label:
        for a, b in pairs:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    found = connected_components(spark, spark.createDataFrame(pairs, "src long, dst long")).collect()
    assert {r.node: r.component for r in found} == label and len(found) == len(label)


def test_balances_that_do_not_fit_fail_the_job(spark):
    amounts = lambda x: spark.createDataFrame([(x,)], "x double").select(to_cents(F.col("x"))).collect()[0][0]
    assert amounts(float("nan")) is None and str(amounts(1.005)) == "1.01"
    for x in (1e17, float("inf")):
        with pytest.raises(Exception):
            amounts(x)


def test_a_feed_without_a_declared_column_is_refused(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/debts.parquet").drop("ValSaldo").write.parquet(f"{tmp_path}/debts.parquet")
    with pytest.raises(ValueError, match="valsaldo"):
        read_feed(spark, str(tmp_path), "debts")


def test_an_empty_commit_file_does_not_block_its_version(spark, tmp_path):
    attempt = versioned.new_version(spark, str(tmp_path), 1)
    (tmp_path / "v-00000001").mkdir()
    (tmp_path / "v-00000001" / versioned.COMMIT_FILE).touch()
    assert versioned.current_version(spark, str(tmp_path)) is None
    assert versioned.commit(spark, attempt) and not versioned.commit(spark, attempt)
    assert versioned.current_version(spark, str(tmp_path)) == attempt


def test_search_bounds_finer_than_a_cent_and_unknown_sort_keys(spark):
    feeds = golden_feeds(spark)
    found = lambda **given: {r.num_cda_nk for r in search.search_debts(spark, feeds, **given).collect()}
    assert found(minSaldo="99.995", maxSaldo="100.004") == {101}
    assert found(minSaldo=100.001, maxSaldo=299.999) == set()
    assert found(minSaldo=-1e300, maxSaldo=1e300) == found(minSaldo=-10**9)
    with pytest.raises(ValueError, match="sort_by"):
        search.search_debts(spark, feeds, sort_by="numero")
