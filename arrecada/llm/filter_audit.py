"""What each filter of a chain removes, in every order in which the filters could run.

Which filters a document fails is one mask of bits.  What then happens to it
in all orders and steps follows from the mask alone: it is removed at the first
filter that it fails.  So every mask has one wide number whose 64-bit fields
say, for each order and step, whether the document goes there.  Documents are
counted per part and mask, the wide numbers are added up that often, and the
fields of the sums are the answers for all orders at once.  A field holds a
count of rows, which stays far below 64 bits, so none runs into the next.

Everything else follows from the removals: a filter that runs first removes
all that fail it, and one that runs last removes only what no other would.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from arrecada.llm.frames import stored

#: The filters, by letter in the order of their bits: under which condition a document fails.
FILTERS = {
    "A": "has fewer than MIN_WORDS words",
    "B": "fewer than MIN_DISTINCT percent of its words are distinct",
    "C": "more than MAX_UPPER percent of its characters are capital letters from A to Z",
    "D": "has one of the characters in MARKUP",
    "E": "equals the text of a document with a smaller id",
}
MIN_WORDS, MIN_DISTINCT, MAX_UPPER, MARKUP = 100, 80, 10, b"#$%&*|"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bytes that continue a character in UTF-8.
FOLLOWING = bytes(range(0x80, 0xC0))
COPY = 1 << list(FILTERS).index("E")

FIELD = np.dtype("<u8")


def failed_by_text(text: bytes | None) -> int:
    """Bits of the filters A to D that a text fails."""
    text = text or b""
    words = text.split()
    characters = len(text.translate(None, FOLLOWING))
    upper = len(text) - len(text.translate(None, UPPER))
    fails = (len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT * len(words),
             100 * upper > MAX_UPPER * characters, len(text.translate(None, MARKUP)) < len(text))
    return sum(1 << bit for bit, failed in enumerate(fails) if failed)


@F.arrow_udf(LongType())
def _failed_by_text(texts: pa.Array) -> pa.Array:
    return pa.array([failed_by_text(t.as_py()) for t in texts], pa.int64())


def with_failures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without its text, with ``failures``: the bits of the filters each document fails.

    Of equal texts, the one with the smallest id passes filter E, and so do
    documents without an id.  The copies of a text never meet in one task:
    only its smallest id is looked for, and joined by id.  Rows that repeat an
    id are judged one by one.  A null text counts as an empty one, a very long
    one is read whole, and an existing column ``failures`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text_column and c.lower() != "failures"]
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    read = stored(docs.select(
        F.struct(*kept).alias("doc"), F.col(f"`{id_column}`").alias("id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        _failed_by_text(text.cast("binary")).alias("by_text")), "filter-failures")
    first = (read.groupBy("digest").agg(F.min("id").alias("id"))
             .select("digest", "id", F.lit(True).alias("is_first")))
    copy = F.col("id").isNotNull() & F.col("is_first").isNull()
    failures = F.col("by_text") + F.when(copy, COPY).otherwise(0)
    return read.join(first, ["id", "digest"], "left").select("doc.*", failures.alias("failures"))


@cache
def _orders(filters: int) -> np.ndarray:
    return np.array(list(permutations(range(filters))))


@cache
def wide_number(mask: int, filters: int) -> int:
    """For every order and step a field that is 1 where a document with this mask is removed."""
    fails = (mask >> _orders(filters)) & 1
    removed = (fails == 1) & (np.cumsum(fails, axis=1) == 1)
    return int.from_bytes(removed.astype(FIELD).tobytes(), "little")


def fields(total: int, filters: int) -> np.ndarray:
    """The fields of a sum of wide numbers, by order and step."""
    orders = _orders(filters)
    return np.frombuffer(total.to_bytes(orders.size * FIELD.itemsize, "little"), FIELD).astype(
        np.int64).reshape(orders.shape)


def _part_report(counts: pd.DataFrame, letters: str, marked: Sequence[str]) -> pd.DataFrame:
    """All orders and steps of one part, from its counts per mask."""
    size, orders = len(letters), _orders(len(letters))

    def removals(times: str) -> np.ndarray:
        return fields(sum(int(n) * wide_number(int(mask), size)
                          for mask, n in zip(counts["failures"], counts[times])), size)

    removed = removals("n")
    by_filter = lambda values: np.array([values(orders == f) for f in range(size)])[orders]
    alone = lambda step: by_filter(lambda own: removed[:, step][own[:, step]][0])
    report = {
        "part": counts["part"].iloc[0],
        "filter_order": np.repeat(["".join(letters[f] for f in order) for order in orders], size),
        "step": np.tile(np.arange(1, size + 1), len(orders)),
        "kept": int(counts["n"].sum()) - np.cumsum(removed, axis=1),
        "removed": removed,
        "redundant": alone(0) - removed,
        "unique_fails": alone(-1),
        **{f"{name}_lost": removals(name) for name in marked},
        "shapley": by_filter(lambda own: removed[own].sum()),
    }
    return pd.DataFrame({k: v.ravel() if isinstance(v, np.ndarray) else v for k, v in report.items()})


def audit(docs: DataFrame, part: Column, marked: dict[str, Column],
          letters: str = "".join(FILTERS)) -> DataFrame:
    """What every order of the filters does at every step, per part of the documents.

    ``docs`` has ``failures``, whose bit k belongs to the k-th of ``letters``.
    ``marked`` names conditions, such as being of good quality; each gets a
    column with the documents that meet it and are removed at this step.
    Returns ``part``, ``filter_order``, ``step`` (from 1) and, in documents:
    ``kept`` after the step, ``removed`` at it, ``redundant`` (fail its filter
    but were removed earlier), ``unique_fails`` (fail only its filter), the
    marked ones lost, and ``shapley``, what the filter removes in all orders
    together.  An empty table has no parts and gives no rows.
    """
    counts = docs.groupBy(part.alias("part"), "failures").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.coalesce(condition, F.lit(False))).alias(name) for name, condition in marked.items()])
    figures = ["kept", "removed", "redundant", "unique_fails", *[f"{name}_lost" for name in marked], "shapley"]
    schema = ", ".join(["part string", "filter_order string", "step int", *[f"{f} long" for f in figures]])
    names = list(marked)
    return counts.groupBy("part").applyInPandas(lambda found: _part_report(found, letters, names), schema)
