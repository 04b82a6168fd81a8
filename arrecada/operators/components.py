"""Connected components of a large graph with DataFrame joins.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converge in
O(log^2 n) rounds whatever the diameter.  Edges are kept as pointers from a
larger to a smaller node id; at convergence every node points straight at the
smallest id of its component.  Each round is checkpointed to the shared
folder, so the plan stays short and a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrecada.session import work_dir


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    nb = _neighbours(edges)
    low = nb.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (nb.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("src"), F.col("m").alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    nb = _neighbours(edges).where(F.col("v") < F.col("u"))
    low = nb.groupBy("u").agg(F.min("v").alias("m"))
    moved = nb.join(low, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    own = low.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every child has one parent and no parent is a child itself.

    Stars share no nodes then, so each star is one whole component.
    """
    parents = edges.select(F.col("dst").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    children = edges.select(F.col("src").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    roles = parents.unionAll(children).groupBy("node").agg(
        F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Component label (smallest node id) of every node that has an edge.

    ``edges`` has columns ``src`` and ``dst`` (node ids, non-null).  Returns
    ``node``, ``component``; nodes without edges are not listed.
    """
    work_dir(spark)
    current = (edges.select(F.greatest("src", "dst").alias("src"),
                            F.least("src", "dst").alias("dst"))
               .where(F.col("src") != F.col("dst")).distinct().checkpoint())
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint()
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    members = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return members.unionByName(roots).distinct()
