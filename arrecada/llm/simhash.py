"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint holds, per bit, whether more than half of its
word shingles have that bit set in their hash, so documents with mostly equal
shingles get fingerprints that differ in few bits.  Two fingerprints are
linked when at most ``max_bits`` bits differ, and linked documents form groups.

Links are found with deletion variants.  The fingerprint is cut into
``max_bits // 2 + 1`` segments, so that two linked fingerprints have a segment
in which at most one bit differs.  Each segment is indexed once per bit with
that bit deleted; linked fingerprints then share a bucket, an equality join
brings them together and the full distance decides.

Work is done once per distinct fingerprint, so copies cost nothing.  A bucket
with more than ``FULL_BUCKET`` fingerprints would need too many comparisons.
Its members are indexed by every point one bit away instead: two fingerprints
differ in at most two bits exactly when they have such a point, or one of
themselves, in common.  At most 65 fingerprints can share a point, so this
stays linear however many near copies there are, and loses no link.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from arrecada.llm.frames import stored
from arrecada.operators.components import connected_components

BITS = 64
#: Largest bucket whose members are compared with each other.
FULL_BUCKET = 64
#: Shingles whose bits are counted at once.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint_of(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """SimHash of one text as an unsigned number; 0 when it has no words."""
    words = (text or b"").lower().split()  # on bytes: A-Z, and ASCII white space
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        total = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8", total)
    set_in = np.zeros(BITS, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = hashes[start:start + SHINGLES_AT_ONCE].view(np.uint8)
        set_in += np.unpackbits(part).reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_in > total).view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit number.

    Words are cut at ASCII white space after lower-casing A-Z.  Texts shorter
    than one shingle hash as a whole; null texts and texts without words get 0.
    """
    @F.arrow_udf(LongType())
    def of(texts: pa.Array) -> pa.Array:
        found = [fingerprint_of(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of(text.cast("binary"))


def fingerprint_hex(value: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _variant_masks(max_bits: int) -> list[int]:
    """For every bit, a mask that keeps the other bits of its segment."""
    count = max_bits // 2 + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    masks = []
    for low, high in zip(cuts, cuts[1:]):
        segment = (1 << high) - (1 << low)
        masks += [_signed(segment & ~(1 << bit)) for bit in range(low, high)]
    return masks


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def links(distinct: DataFrame, max_bits: int = 2, full_bucket: int = FULL_BUCKET) -> DataFrame:
    """Pairs ``src``, ``dst`` that connect all fingerprints within ``max_bits`` bits.

    ``distinct`` has one column ``fp`` without repeats.  Pairs from buckets of
    up to ``full_bucket`` members are all there; members of fuller buckets are
    tied to the smallest fingerprint around each shared point, which connects
    the same groups with fewer pairs.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    masks = F.array(*[F.lit(m).cast("long") for m in _variant_masks(max_bits)])
    # Each fingerprint turns into many rows, so the few bytes read are spread over all tasks.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = (distinct.repartition(tasks).select("fp", F.posexplode(masks).alias("bit", "mask"))
                .select("fp", "bit", F.col("fp").bitwiseAND(F.col("mask")).alias("rest")))
    buckets = (variants.groupBy("bit", "rest")
               .agg(F.count("*").alias("size"), F.min("fp").alias("src"), F.max("fp").alias("dst"))
               .where(F.col("size") > 1))
    buckets = stored(buckets, "simhash-buckets")
    near = _distance("src", "dst") <= max_bits
    of_two = buckets.where((F.col("size") == 2) & near).select("src", "dst")

    # Buckets grow with the documents: merged, never broadcast.
    fuller = buckets.where(F.col("size") > 2).select("bit", "rest", "size").hint("merge")
    members = stored(variants.join(fuller, ["bit", "rest"]), "simhash-members")
    small = members.where(F.col("size") <= full_bucket)
    of_few = (small.select("bit", "rest", F.col("fp").alias("src"))
              .join(small.select("bit", "rest", F.col("fp").alias("dst")), ["bit", "rest"])
              .where((F.col("src") < F.col("dst")) & near).select("src", "dst"))

    crowded = members.where(F.col("size") > full_bucket).select("fp").distinct()
    flips = F.array(*[F.lit(_signed(m)).cast("long") for m in [0, *(1 << b for b in range(BITS))]])
    around = (crowded.select("fp", F.explode(flips).alias("flip"))
              .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("point"))
              .agg(F.collect_list("fp").alias("near")).where(F.size("near") > 1))
    if max_bits == 1:  # only the point itself is within one bit of everything around it
        around = around.where(F.array_contains("near", F.col("point"))).withColumn("dst", F.col("point"))
    else:
        around = around.withColumn("dst", F.array_min("near"))
    of_many = (around.select(F.explode("near").alias("src"), "dst")
               .where(F.col("src") != F.col("dst")))
    return of_two.unionAll(of_few).unionAll(of_many).distinct()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the document's group, its own when
    nothing else is near.  Ids may be of any type that has an order.  Rows
    that repeat an id are returned as often as they occur; a null id never
    names a group unless all ids in it are null.  Other columns are ignored.
    """
    prints = stored(docs.select(F.col(id_column).alias("id"),
                                fingerprint(F.col(text_column), shingle_words).alias("fp")),
                    "simhash-prints")
    first = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    linked = connected_components(docs.sparkSession, links(first.select("fp"), max_bits))
    linked = linked.select(F.col("node").alias("fp"), "component")
    named = (first.join(linked, "fp").groupBy("component")
             .agg(F.min("first_id").alias("group_id")))
    groups = (first.join(linked.join(named, "component").select("fp", "group_id"), "fp", "left")
              .select("fp", F.coalesce("group_id", "first_id").alias("component_id")))
    groups = stored(groups, "simhash-groups")  # two plain tables: a fingerprint of many copies is split
    return (prints.join(groups, "fp", "left")
            .select(F.col("id").alias(id_column), F.col("fp").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows that repeat an id, or have none, are told apart by their position, so
    exactly one row of every group stays.  All columns are kept.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"),
                                  F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")),
                      "simhash-docs")
    given = F.col("doc").getField(id_column)
    ranked = numbered.select(F.struct(given.isNull().alias("missing"), given.alias("given"),
                                      F.col("row")).alias("id"),
                             F.col("doc").getField(text_column).alias("text"))
    groups = near_duplicate_groups(ranked, "id", "text", shingle_words, max_bits)
    kept = groups.where(F.col("id") == F.col("component_id")).select(F.col("id.row").alias("row"))
    return numbered.join(kept, "row", "left_semi").select("doc.*")
