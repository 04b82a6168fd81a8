"""Exact duplicates by progressive refinement.

Texts that differ in length differ, so only texts whose length occurs again
need a closer look, and of those only texts whose beginnings are alike as well.
Those two things are known after one reading of the table.  In the second
reading, the whole content is hashed only where both length and beginning
occur again.

Which ones do is kept in a bitmap of fixed size that every task gets.  Two
pairs of length and beginning can share a bit; then a text is hashed without
need, but no duplicate is ever missed.  So the texts themselves are never
shuffled or stored.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrecada.llm.frames import stored

#: Characters of a text that are looked at first.
BEGINNING = 256
#: Size of the bitmap: so many parts of 32,768 bits (4 KB) each, 8 MB in all.
BITMAP_PARTS = 2048
PART_BITS = 32_768
#: Groups with more than one part in so many of all rows are looked up in every task;
#: there can be no more of them than this.
FREQUENT = 10_000


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null as an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _shape(text: Column) -> tuple[Column, Column]:
    """Length of a text, and a hash of its beginning."""
    return F.length(text).alias("length"), F.xxhash64(F.substring(text, 1, BEGINNING)).alias("beginning")


def _bit(*parts: Column) -> Column:
    """The place in the bitmap that belongs to the parts, from 1."""
    return F.pmod(F.xxhash64(*parts), F.lit(BITMAP_PARTS * PART_BITS)) + 1


def repeated_shapes(texts: DataFrame) -> DataFrame:
    """Bitmap of the pairs of length and beginning that occur again, in at most ``BITMAP_PARTS`` rows.

    ``texts`` has one column, ``text``.  Lengths are compared first, then the
    beginnings of texts whose length is not their own.
    """
    shapes = stored(texts.select(*_shape(F.col("text"))).groupBy("length", "beginning").count(),
                    "text-shapes")
    lengths = shapes.groupBy("length").agg(F.sum("count").alias("texts")).where(F.col("texts") > 1)
    again = shapes.where(F.col("count") > 1).join(lengths, "length", "left_semi")
    bit = _bit(F.col("length"), F.col("beginning"))
    return again.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))


def _is_set(bits: Column, position: Column) -> Column:
    """Whether a bitmap (null for an empty one) has the bit at ``position``."""
    byte = F.conv(F.hex(F.substring(bits, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    bit = F.call_function("getbit", byte.cast("long"), (position % 8).cast("int"))
    return F.coalesce(bit == 1, F.lit(False))


def _with_groups(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """``rows`` with the columns of their group, by ``digest``.

    A group that holds many of the rows would put them all in one task.  Such
    groups are few, whatever the table, so they are sent to every task.
    """
    frequent = F.col("group_size") * FREQUENT > total
    marked = rows.join(F.broadcast(groups.where(frequent)), "digest", "left")
    found = marked.where(F.col("group_size").isNotNull())
    others = marked.where(F.col("group_size").isNull()).select(*rows.columns)
    return found.unionByName(others.join(groups.where(~frequent), "digest", "left"))


def with_duplicate_groups(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``docs`` without its text, with what is known about each row's copies.

    Texts are equal when they are after ``normalised``.  Added are ``keep_id``,
    the smallest id among the equal texts, ``group_size``, how many rows have
    the text, and ``kept``, true for one row of each group: the one with that
    id.  Among rows that repeat the id, any one of them is kept.  Null ids come
    after all others.  Null and empty texts are equal.  Columns of those three
    names are replaced.  A very long text is read whole, and an empty table
    gives no rows.
    """
    added = ("keep_id", "group_size", "kept")
    others = [c for c in docs.columns if c != text_column and c.lower() not in added]
    text = normalised(F.col(f"`{text_column}`"))
    bitmap = repeated_shapes(docs.select(text.alias("text")))

    read = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("doc"),
                       F.col(f"`{id_column}`").alias("id"), text.alias("text"))
    shaped = read.withColumn("bit", _bit(*_shape(F.col("text"))))
    looked_up = shaped.withColumn("part", F.bitmap_bucket_number("bit")).join(
        F.broadcast(bitmap), "part", "left")
    again = _is_set(F.col("bits"), F.bitmap_bit_position("bit"))
    rows = stored(looked_up.select(
        "doc", F.struct(F.col("id").isNull().alias("missing"), F.col("id"),
                        F.monotonically_increasing_id().alias("row")).alias("rank"),
        F.when(again, F.unhex(F.sha2(F.col("text"), 256))).alias("digest")), "text-digests")

    hashed = rows.where(F.col("digest").isNotNull())
    groups = stored(hashed.groupBy("digest").agg(F.min("rank").alias("first"),
                                                 F.count(F.lit(1)).alias("group_size"))
                    .where(F.col("group_size") > 1), "duplicate-groups")
    single = rows.where(F.col("digest").isNull()).select(
        "*", F.lit(None).cast(groups.schema["first"].dataType).alias("first"),
        F.lit(None).cast("long").alias("group_size"))
    known = _with_groups(hashed, groups, rows.count()).unionByName(single)
    first = F.coalesce(F.col("first"), F.col("rank"))
    return known.select("doc.*", first["id"].alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        (first == F.col("rank")).alias("kept"))
