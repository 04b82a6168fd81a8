"""Dense numbering and running sums that scale past one task.

A window without ``partitionBy`` (a global ``row_number`` or running sum)
moves every row into a single task.  These operators split the order column
into ranges whose bounds are fixed once from approximate quantiles, run the
window inside each range, and add the totals of all earlier ranges, which
form a table of one row per range.  Grouped variants do the same inside each
group, so a group holding a third of all rows is still spread over many
ranges and tasks.

The bounds are computed once and embedded as literals, so every evaluation of
the plan assigns the same ranges and the numbering is deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrecada.session import COMPACT_PARQUET, fresh_path

#: Target number of rows in one range; a range is sorted inside one task.
ROWS_PER_RANGE = 2_000_000


def range_count(rows: int, rows_per_range: int = ROWS_PER_RANGE) -> int:
    """How many ranges to cut ``rows`` rows into."""
    return max(1, math.ceil(rows / rows_per_range))


def range_bounds(df: DataFrame, column: str, ranges: int,
                 relative_error: float | None = None) -> list[float]:
    """Inner bounds that split ``column`` into about ``ranges`` equal-count ranges."""
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    err = relative_error if relative_error is not None else min(0.01, 0.25 / ranges)
    values = df.select(F.col(column).cast("double").alias(column)).approxQuantile(column, probs, err)
    return sorted({v for v in values if v is not None and not math.isnan(v)})


def line_bounds(df: DataFrame, column: str = "file_line",
                rows_per_range: int = ROWS_PER_RANGE) -> tuple[list[float], int]:
    """Range bounds for a dense line-number column, and the row count.

    Line numbers are positions in a file, so equal-width ranges between the
    smallest and largest hold about equal numbers of rows; one aggregate pass
    replaces a quantile sketch.
    """
    stats = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    if stats["n"] == 0 or stats["lo"] is None:
        return [], 0
    ranges = range_count(stats["n"], rows_per_range)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    step = (hi - lo + 1) / ranges
    return sorted({lo + step * i for i in range(1, ranges)}), int(stats["n"])


def with_range(df: DataFrame, column: str, bounds: Sequence[float], out: str) -> DataFrame:
    """Add ``out``, the index of the range of ``column`` (a binary search on the JVM)."""
    if not bounds:
        return df.withColumn(out, F.lit(0))
    tmp = f"{out}_input"
    bucketizer = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol=tmp,
                            outputCol=out, handleInvalid="keep")
    ranged = bucketizer.transform(df.withColumn(tmp, F.col(column).cast("double")))
    return ranged.drop(tmp).withColumn(out, F.col(out).cast("int"))


def exclusive_prefix_sum(df: DataFrame, order: str, value: str, out: str,
                         groups: Sequence[str] = (), bounds: Sequence[float] | None = None,
                         rows_hint: int | None = None, group_total: str | None = None
                         ) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same group with smaller ``order``.

    ``order`` must be unique within a group and group columns must not be
    null.  ``bounds`` fixes the ranges; without them they are computed from
    ``rows_hint`` (or a count).  With ``group_total`` the group's full sum is
    added as well.  Input small enough for one range needs no range table.
    """
    groups = list(groups)
    if bounds is None:
        rows = rows_hint if rows_hint is not None else df.count()
        ranges = range_count(rows)
        bounds = range_bounds(df, order, ranges) if ranges > 1 else []
    whole = Window.partitionBy(*groups) if groups else Window.partitionBy()
    if not bounds:
        earlier = whole.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        out_df = df.withColumn(out, F.coalesce(F.sum(value).over(earlier), F.lit(0)))
        if group_total:
            out_df = out_df.withColumn(group_total, F.sum(value).over(whole))
        return out_df

    rng = "_range"
    ranged = with_range(df, order, bounds, rng)
    keys = [*groups, rng]
    inside = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))

    totals = ranged.groupBy(*keys).agg(F.sum(value).alias("_range_total"))
    totals = totals.withColumn(
        "_range_before", F.coalesce(F.sum("_range_total").over(
            whole.orderBy(rng).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    extra = []
    if group_total:
        totals = totals.withColumn(group_total, F.sum("_range_total").over(whole))
        extra = [group_total]
    totals = totals.select(*keys, "_range_before", *extra)
    joined = ranged.join(totals, keys)
    result = joined.withColumn(out, F.col("_range_before") + F.col("_inside"))
    return result.select(*df.columns, out, *extra)


def dense_number(df: DataFrame, order: str, out: str, rows_hint: int | None = None,
                 bounds: Sequence[float] | None = None, cast: str = "long") -> DataFrame:
    """Number rows 1..n without gaps in ascending ``order`` (unique values)."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    numbered = exclusive_prefix_sum(ones, order, "_one", out, bounds=bounds, rows_hint=rows_hint)
    return numbered.withColumn(out, (F.col(out) + 1).cast(cast)).drop("_one")


def number_stored(df: DataFrame, order: Sequence[str], out: str,
                  rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Number rows 1..n in ascending order of the columns ``order``, which are dropped.

    The rows are sorted by many tasks and written once to the work folder, each
    with its place in its task.  Numbers then follow from the rows per task, a
    short list, so reading them again gives the same ones.  Rows equal in
    ``order`` are numbered as they come.
    """
    spark = df.sparkSession
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    path = fresh_path(spark, f"{out}-rows")
    (sorted_rows.withColumn("_place", F.monotonically_increasing_id()).drop(*order)
     .write.options(maxRecordsPerFile=rows_per_range, **COMPACT_PARQUET).parquet(path))
    stored = spark.read.parquet(path)
    task = F.shiftright("_place", 33).cast("int")
    rows = {r["task"]: r["count"] for r in stored.groupBy(task.alias("task")).count().collect()}
    before = list(accumulate((rows.get(i, 0) for i in range(max(rows, default=0))), initial=0))
    in_task = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    number = F.get(F.lit(before), task).cast("long") + in_task + 1
    return stored.withColumn(out, number).drop("_place")


def replicate(df: DataFrame, count: str, index: str, chunk: int = 100_000) -> DataFrame:
    """Emit each row ``count`` times with ``index`` = 1..count.

    Rows standing for many equal rows are expanded in chunks, so no single
    array holds more than ``chunk`` elements.
    """
    chunks = F.ceil(F.col(count) / F.lit(chunk)).cast("long")
    return (df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
            .withColumn(index, F.explode(F.sequence(
                F.col("_chunk") * chunk + 1,
                F.least((F.col("_chunk") + 1) * chunk, F.col(count).cast("long")))))
            .drop("_chunk"))
