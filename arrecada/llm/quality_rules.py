"""Rule-based quality filter with a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and a number whose bit k says that rule k failed.  Policies are named, versioned
sets of rules: applying one, or asking what a rule contributes, only looks at
the bits, so policies can change without reading a text again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from operator import eq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

ASCII_SPACE = b"\t\n\x0b\x0c\r "
SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
WINDOW_WORDS = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_upper", "n_letters", "n_echoes")

#: Rules in the order of their bits; a rule's bit never changes its meaning.
#: Each is a condition on the measurements under which a document fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "n_dup_lines > 2 and 100 * n_dup_lines > 30 * n_lines",
    "shouting": "100 * n_upper > 40 * n_letters",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "stutter": "100 * n_echoes > 30 * n_words",
}

#: Versioned policies: the rules under which a document is rejected.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_passages"),
    "2027-01": ("few_words", "repeated_passages", "many_symbols", "repeated_lines", "shouting",
                "word_length", "stutter"),
}
CURRENT_POLICY = "2027-01"


def _count(data: bytes, members: bytes) -> int:
    return len(data) - len(data.translate(None, members))


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of words that occurs at least twice."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, done = 0, 0  # words before ``done`` are settled
    for start, found in enumerate(windows):
        if times[found] > 1:
            covered += start + window - max(start, done)
            done = start + window
    return covered


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - _count(data, ASCII_SPACE), _count(data, SYMBOLS), len(lines),
            len(lines) - len(set(lines)), repeated_words(words), _count(data, UPPER),
            _count(data, UPPER + LOWER), sum(map(eq, words, words[1:])))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    rows = [measure(t.as_py()) for t in texts]
    columns = zip(*rows) if rows else [[] for _ in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def with_ledger(docs: DataFrame, text_column: str = "text", measures: str = "measures",
                failed: str = "failed_rules") -> DataFrame:
    """``docs`` with its measurements and failure bits.

    Words are runs of characters other than ASCII white space.  A null text
    counts as an empty one.  ``measures`` and ``failed`` name the added
    columns and replace columns of those names.
    """
    measured = docs.withColumn(measures, _measures(F.col(text_column)))
    bits = F.lit(0).cast("long")
    for position, rule in enumerate(RULES.values()):
        failing = F.expr(_qualified(rule, measures))
        bits = bits.bitwiseOR(F.when(failing, F.lit(1 << position)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn(failed, bits)


def _qualified(rule: str, measures: str) -> str:
    return " ".join(f"`{measures}`.{word}" if word in MEASURES else word for word in rule.split())


def policy_mask(policy: str = CURRENT_POLICY,
                policies: Mapping[str, tuple[str, ...]] = POLICIES) -> int:
    """The bits of the rules that ``policy`` applies."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in policies[policy])


def passes(failed: Column, policy: str = CURRENT_POLICY) -> Column:
    """Whether a document with these failure bits is kept under ``policy``."""
    return failed.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str = CURRENT_POLICY,
             failed: str = "failed_rules") -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and that only it rejects.

    Documents are first counted per combination of failure bits, of which
    there are at most two to the power of the number of rules.
    """
    mask = policy_mask(policy)
    combinations = ledger.groupBy(F.col(failed).bitwiseAND(F.lit(mask)).alias("bits")).count()
    order = list(RULES)
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << order.index(r)).alias("bit"))
                      for r in POLICIES[policy]])
    return (combinations.select("bits", "count", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))
                       .otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))
                       .otherwise(0)).alias("rejected_alone")))


def keep_good(docs: DataFrame, text_column: str = "text", policy: str = CURRENT_POLICY) -> DataFrame:
    """The rows of ``docs`` whose text passes ``policy``, with their columns unchanged."""
    ledger = with_ledger(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                                     F.col(text_column).alias("text")))
    return ledger.where(passes(F.col("failed_rules"), policy)).select("doc.*")
