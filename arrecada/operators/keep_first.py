"""Keep the first record per key, in source order.

``dropDuplicates`` keeps an arbitrary row.  Here the row with the smallest
order value wins.  It is one aggregation with ``min_by``, so Spark combines
partial results before the shuffle and a hot key never gathers its rows in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Column | str,
               columns: Sequence[str]) -> DataFrame:
    """One row per key: the ``columns`` of the row with the smallest ``order``.

    ``order`` may be a struct to order by several fields.  Null keys form one
    group, like any other key value.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    keep = [c for c in columns if c not in keys]
    chosen = F.min_by(F.struct(*[F.col(c) for c in keep]), order_col).alias("_first")
    return (df.groupBy(*keys).agg(chosen)
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in keep]))
