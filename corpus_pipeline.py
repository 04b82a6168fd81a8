"""From raw documents to token ids: filter, deduplicate, pseudonymise, mix, encode.

Each stage takes a session, the documents that the stage before it kept and
the folder of the tables.  Its result is written to the shared work folder and
read back, so a stage that fails can be repeated from there.

Null and empty texts fail the quality rules and go no further.  Of repeated
rows and of near duplicates the one with the smallest id stays; if ids repeat
as well, any one of them.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrecada.llm import byte_bpe, pseudonyms, quality_rules, simhash, source_mix
from arrecada.llm.frames import read_table, stored
from arrecada.llm.jobs import pseudonym_key


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def pseudonymise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that small sources count for more, in random order."""
    return source_mix.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mixture, in its order."""
    return docs.select("doc_id", "source", byte_bpe.encode(F.col("text")).alias("token_ids"))


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("pseudonyms", pseudonymise),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
