"""Property tests of the scalable operators against brute force on random inputs."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from arrecada.operators.ntile import ntile_buckets, value_bounds
from arrecada.operators.numbering import exclusive_prefix_sum
from tests.helpers import rows_of

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(1, 60), st.integers(1, 4)),
    min_size=1, max_size=400)


@SETTINGS
@given(rows=rows_strategy, cuts=st.lists(st.integers(2, 59), max_size=4, unique=True))
def test_weighted_ntile_equals_sorted_buckets(spark, rows, cuts):
    df = spark.createDataFrame([(g, Decimal(v), w) for g, v, w in rows],
                               "g string, v decimal(18,2), w long")
    got = {(r[0], r[1]): (r[2], r[3])
           for r in rows_of(ntile_buckets(df, "g", "v", "w", bounds=sorted(float(c) for c in cuts)))}
    expected = {}
    for group in {g for g, _, _ in rows}:
        values = sorted(v for g, v, w in rows if g == group for _ in range(w))
        n = len(values)
        z, m = divmod(n, 100)
        pos = 0
        for bucket in range(1, min(n, 100) + 1):
            size = z + 1 if bucket <= m else z
            chunk = values[pos:pos + size]
            pos += size
            expected[(group, bucket)] = (len(chunk), float(sum(chunk)))
    assert got == expected


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 9)), min_size=1, max_size=300),
       cuts=st.lists(st.integers(1, 299), max_size=5, unique=True))
def test_prefix_sum_equals_running_total(spark, rows, cuts):
    data = [(g, i, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g long, o long, v long")
    out = exclusive_prefix_sum(df, "o", "v", "before", groups=["g"],
                               bounds=sorted(float(c) for c in cuts), group_total="total")
    got = {r["o"]: (r["before"], r["total"]) for r in out.collect()}
    totals = {}
    for g, _, v in data:
        totals[g] = totals.get(g, 0) + v
    running = {}
    for g, o, v in data:
        assert got[o] == (running.get(g, 0), totals[g])
        running[g] = running.get(g, 0) + v


def test_bounds_from_bins_split_distinct_values_evenly(spark):
    # A third of all rows hold one value; it counts once.
    values = [i / 100 for i in range(1, 20_001)] + [-5.0] * 10 + [150.0] * 10_000
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "v double")
    bounds = value_bounds(df, "v", len(values), rows_per_range=2_000)
    sizes = [len([v for v in set(values) if low <= v < high])
             for low, high in zip([-10.0, *bounds], [*bounds, 1e9])]
    assert len(sizes) >= 9 and max(sizes) <= 2_500
    assert value_bounds(df, "v", 2_000, rows_per_range=2_000) == []
