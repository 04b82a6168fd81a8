"""Mixing sources to target weights by Poisson replication.

Each document of a source is repeated a random number of times whose mean is
the source's repetition rate: the text the mixture wants from the source over
the text the source has.  The number comes from a hash of the document, turned
into a Poisson number by inverting its distribution, so a document's count
depends neither on other documents nor on how the table is partitioned.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrecada.llm.frames import stored


#: Without given weights, a source weighs its share of the text to this power,
#: which draws more from small sources than they hold.
TEMPERATURE = 0.5
#: Rates of up to so many sources are sent to every task, in less than 10 MB.
FEW_SOURCES = 10_000
#: Highest rate of one drawing.  Poisson numbers add up, so a higher rate is drawn in parts.
HIGHEST_RATE = 16


def _uniform(*parts: Column) -> Column:
    """A number between 0 and 1, neither included, from a hash of the parts."""
    bits = F.shiftrightunsigned(F.xxhash64(*parts), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... up to where they reach 1.

    Their number, and the time to work them out, grow with the rate.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.exp(-rate).alias("p"), F.exp(-rate).alias("sum"),
                     F.array(F.exp(-rate)).alias("steps"))

    def step(s: Column, k: Column) -> Column:
        p = s["p"] * rate / k
        total = s["sum"] + p
        return F.struct(p.alias("p"), total.alias("sum"), F.concat(s["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["steps"])


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None,
                     text_column: str = "text", source_column: str = "source",
                     total_chars: int | None = None) -> DataFrame:
    """Per source: its size in characters and the mean number of copies of its documents.

    A document counts its characters and one for its end.  Sources missing
    from ``weights`` get weight 0.  ``total_chars`` is the size of the
    mixture, by default that of ``docs``.
    """
    size = F.coalesce(F.length(F.col(f"`{text_column}`")), F.lit(0)).cast("long") + 1
    sizes = docs.groupBy(F.col(f"`{source_column}`").alias("source")).agg(F.sum(size).alias("chars"))
    if weights is None:
        weight = F.pow(F.col("chars").cast("double"), F.lit(TEMPERATURE))
    elif weights:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(F.try_element_at(given, F.col("source")).cast("double"), F.lit(0.0))
    else:
        weight = F.lit(0.0)
    weighted = stored(sizes.withColumn("weight", weight), "source-sizes")
    whole = weighted.agg(F.sum("weight").alias("weight"), F.sum("chars").alias("chars")).first()
    if not whole["weight"]:
        return weighted.select("source", "chars", F.lit(0.0).alias("rate"))
    wanted = total_chars if total_chars is not None else whole["chars"]
    return weighted.select("source", "chars", (
        F.lit(wanted / whole["weight"]) * F.col("weight") / F.col("chars")).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = 0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                total_chars: int | None = None) -> DataFrame:
    """The mixture: documents repeated at their source's rate, in random order.

    Returns the columns of ``docs``; a document drawn n times is there n
    times, one drawn 0 times is not.  Rows without a source form a source of
    their own, which only ``weights=None`` draws from.  Rows that repeat an id
    and a text get the same count.  A null text is drawn like an empty one.
    """
    rates = repetition_rates(docs, weights, text_column, source_column, total_chars)
    few = rates.count() <= FEW_SOURCES
    parts = F.greatest(F.ceil(F.col("rate") / HIGHEST_RATE), F.lit(1)).cast("int")
    rates = rates.where(F.col("rate") > 0).withColumn("parts", parts)
    rates = rates.select("source", "parts", poisson_steps(F.col("rate") / F.col("parts")).alias("steps"))
    if few:  # else the documents are dealt out by source, and adaptive execution splits large ones
        rates = F.broadcast(rates)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    doc = lambda name: F.col("doc").getField(name)
    drawn = F.transform(F.sequence(F.lit(1), F.col("parts")), lambda part: _uniform(F.col("document"), part))
    count = F.aggregate(drawn, F.lit(0), lambda total, u: total + F.size(F.filter("steps", lambda step: step < u)))
    copies = (packed.withColumn("document", F.xxhash64(F.lit(seed), doc(id_column), doc(text_column)))
              .join(rates, doc(source_column).eqNullSafe(F.col("source")))
              .withColumn("count", count).where(F.col("count") > 0)
              .select("doc", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy")))
    order = F.xxhash64(F.lit(seed), doc(id_column), F.col("copy"), doc(text_column))
    return (copies.withColumn("order", order).repartition("order")
            .sortWithinPartitions("order").select("doc.*"))
