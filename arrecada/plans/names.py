"""Finding registered persons by name in spite of typing errors.

Two names match when at most ``MOST_EDITS`` characters must be inserted,
deleted or replaced to turn one into the other.  Comparing every typed name
with every person would not scale.  Instead a registered name is cut into
four segments.  Two edits leave at least two of them as they are, moved by no
more places than characters were inserted or deleted before them.  Pairs of
segments are the keys of an equality join with the same pairs cut from the
typed name at all places they could have moved to, and only names that share
a key are compared.  No match is missed, and equal names are compared once.
"""

from __future__ import annotations

import re
import unicodedata
from itertools import combinations, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from arrecada.plans.dimensions import debtor_master_records
from arrecada.session import fresh_path
from arrecada.sources.feeds import Feeds

MOST_EDITS = 2
SEGMENTS = MOST_EDITS + 2
#: Characters with the Unicode property White_Space.
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

#: Pairs of segments that stay as they are, with how far each and the name's end move.
#: Moving costs an edit per place before, between and after them.
MOVES = [(i, j, first, first + between, first + between + after)
         for i, j in combinations(range(SEGMENTS), 2)
         for first, between, after in product(range(-MOST_EDITS, MOST_EDITS + 1), repeat=3)
         if abs(first) + abs(between) + abs(after) <= MOST_EDITS]


def normal_form(name: str | None) -> str | None:
    """``name`` without accents, in upper case, with single spaces between words."""
    if name is None:
        return None
    bare = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return _SPACES.sub(" ", bare.upper()).strip(" ")


@F.arrow_udf(StringType())
def normalised(names: pa.Array) -> pa.Array:
    """``normal_form`` of a column of names."""
    return pa.array([normal_form(n.as_py()) for n in names], pa.string())


def _cut(size: Column, segment: Column) -> Column:
    """Where a segment of a name of ``size`` characters begins, from 0."""
    return F.floor(size * segment / SEGMENTS).cast("int")


def _keys(name: Column, size: Column, move: Column) -> Column:
    """Hash of two segments of a registered name of ``size`` characters, cut from ``name`` where they moved to.

    Null where a segment would begin before the name.
    """
    def segment(number: Column, moved: Column) -> tuple[Column, Column]:
        start = _cut(size, number)
        return start + moved, F.substring(name, start + moved + 1, _cut(size, number + 1) - start)

    (one_at, one), (other_at, other) = segment(move["i"], move["one"]), segment(move["j"], move["other"])
    return F.when((one_at >= 0) & (other_at >= 0), F.xxhash64(size, move["i"], move["j"], one, other))


def _with_keys(names: DataFrame, moves: list[tuple[int, ...]]) -> DataFrame:
    """Each ``name`` with its keys under the given moves; two moves can give the same key."""
    listed = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("i", "j", "one", "other", "end"), m)])
                       for m in moves])
    moved = names.select("name", F.explode(listed).alias("m")).withColumn("size", F.length("name") - F.col("m.end"))
    return (moved.where(F.col("size") > 0).select("name", _keys(F.col("name"), F.col("size"), F.col("m")).alias("key"))
            .where(F.col("key").isNotNull()))


def near_names(typed: DataFrame, registered: DataFrame) -> DataFrame:
    """Pairs ``typed``, ``registered`` of names within ``MOST_EDITS``, with their ``distancia``.

    Both frames have one column ``name`` of distinct, non-empty names.  A name has up to 150
    keys, which Spark does not count when it judges a table small enough to be sent to
    every task or to be handled by one.  So typed names are dealt out before their keys are
    cut, and the keys are always sorted and merged.
    """
    tasks = int(typed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = _with_keys(typed.repartition(tasks), MOVES).withColumnRenamed("name", "typed")
    known = _with_keys(registered, [m for m in MOVES if not any(m[2:])]).withColumnRenamed("name", "registered")
    pairs = asked.hint("merge").join(known, "key").select("typed", "registered").distinct()
    return pairs.withColumn("distancia", F.levenshtein("typed", "registered", MOST_EDITS)).where("distancia >= 0")


def debtor_name_matches(feeds: Feeds, lookups: DataFrame) -> DataFrame:
    """For each looked-up name, the persons whose names are nearest to it.

    Names are compared in ``normal_form``.  All persons at the smallest
    distance are given; names with nobody within ``MOST_EDITS`` give no row.
    """
    spark, path = lookups.sparkSession, fresh_path(lookups.sparkSession, "normalised-names")
    debtor_master_records(feeds).select(
        "idpessoa", "descNome", normalised("descNome").alias("registered")).write.parquet(path)
    people = spark.read.parquet(path)  # read twice below
    asked = lookups.select("lookup_id", normalised("nome").alias("typed"))
    distinct = lambda df, column: df.select(F.col(column).alias("name")).where(F.length("name") > 0).distinct()
    near = near_names(distinct(asked, "typed"), distinct(people, "registered"))
    smallest = F.min("distancia").over(Window.partitionBy("typed"))
    found = near.withColumn("_smallest", smallest).where(F.col("distancia") == F.col("_smallest"))
    return (found.hint("merge").join(asked, "typed").hint("merge").join(people, "registered")
            .select("lookup_id", "idpessoa", "descNome", "distancia"))
