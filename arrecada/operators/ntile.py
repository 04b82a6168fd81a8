"""Exact equal-count buckets (``NTILE``) over weighted values, without a global sort.

``NTILE(100) OVER (PARTITION BY g ORDER BY v)`` sorts each group in one task,
and a report with six groups runs in six tasks.  Here the values are first
collapsed to one row per distinct (group, value) with a count, which also
absorbs any value repeated millions of times.  Their rank ranges come from a
range-split running count, and each distinct value is spread over the at most
``buckets`` buckets its rank range touches.  The bucket of rank r among n
follows NTILE: with z = n div k and m = n mod k, the first m buckets hold z+1
rows and the rest z.  Equal values may straddle a bucket border; since they
are equal, the bucket sums do not depend on how the tie is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrecada.operators.numbering import ROWS_PER_RANGE, exclusive_prefix_sum, range_count

#: Values whose natural logarithms lie within one part in so many share a bin.
BINS_PER_E = 2000


def _bucket_of(rank: Column, z: Column, m: Column) -> Column:
    head = m * (z + 1)
    return F.when(rank <= head, F.floor((rank - 1) / (z + 1)) + 1).otherwise(
        m + F.floor((rank - 1 - head) / F.greatest(z, F.lit(1))) + 1).cast("long")


def _bucket_start(k: Column, z: Column, m: Column) -> Column:
    return F.when(k <= m, (k - 1) * (z + 1) + 1).otherwise(m * (z + 1) + (k - 1 - m) * z + 1)


def ranked_values(df: DataFrame, group: str, value: str, weight: str | None = None,
                  bounds: Sequence[float] | None = None) -> DataFrame:
    """One row per distinct (group, value): ``_c`` rows, ``_before`` rows below it
    in the group and ``_n`` rows in the group.

    ``bounds`` split the values into ranges (see ``value_bounds``); without
    them the distinct values are counted first to decide.
    """
    count = F.sum(weight) if weight else F.count(F.lit(1))
    distinct = df.groupBy(group, value).agg(count.cast("long").alias("_c"))
    return exclusive_prefix_sum(distinct, value, "_c", "_before", groups=[group],
                                bounds=bounds, group_total="_n")


def value_bounds(source: DataFrame, value: str, rows: int, rows_per_range: int = ROWS_PER_RANGE,
                 step: float = 0.01) -> list[float]:
    """Bounds between ranges of ``value`` with about ``rows_per_range`` distinct values each.

    ``rows`` is an upper bound of the rows to rank; below one range's worth
    nothing is read.  Otherwise the values are counted in narrow bins, whose
    number does not grow with the rows.  A bin counts for no more than the
    multiples of ``step`` that fit into it, since equal values are ranked as one.
    """
    if range_count(rows, rows_per_range) <= 1:
        return []
    number = F.col(value).cast("double")
    bins = (source.where(number.isNotNull() & ~F.isnan(number))
            .groupBy(F.floor(F.log1p(F.abs(number)) * BINS_PER_E).alias("_bin"), F.signum(number).alias("_sign"))
            .agg(F.count(F.lit(1)).alias("_rows"), F.min(number).alias("_low")))
    width = F.exp((F.col("_bin") + 1) / BINS_PER_E) - F.exp(F.col("_bin") / BINS_PER_E)
    size = F.least(F.col("_rows").cast("double"), width / step + 1)
    order = Window.partitionBy().orderBy("_low")
    bins = bins.select("_low", size.alias("_size")).withColumn("_range", F.floor(
        F.coalesce(F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        / rows_per_range))
    firsts = bins.groupBy("_range").agg(F.min("_low").alias("_low")).where("_range > 0")
    return sorted(row["_low"] for row in firsts.collect())


def ntile_buckets(df: DataFrame, group: str, value: str, weight: str | None = None,
                  buckets: int = 100, bounds: Sequence[float] | None = None) -> DataFrame:
    """Per group and bucket 1..``buckets``: ``rows`` and ``amount`` (exact sum of values).

    A group with fewer rows than ``buckets`` fills only buckets 1..n.
    """
    ranked = ranked_values(df, group, value, weight, bounds)
    n = F.col("_n")
    z = F.floor(n / buckets).cast("long")
    m = (n % buckets).cast("long")
    first = F.col("_before") + 1
    last = F.col("_before") + F.col("_c")
    spread = ranked.withColumn("_k", F.explode(F.sequence(_bucket_of(first, z, m),
                                                          _bucket_of(last, z, m))))
    k = F.col("_k")
    overlap = (F.least(last, _bucket_start(k + 1, z, m) - 1)
               - F.greatest(first, _bucket_start(k, z, m)) + 1)
    spread = spread.withColumn("_overlap", overlap.cast("long"))
    return (spread.groupBy(group, F.col("_k").cast("int").alias("bucket"))
            .agg(F.sum("_overlap").alias("rows"),
                 F.sum(F.col(value) * F.col("_overlap").cast("decimal(20,0)")).alias("amount")))
