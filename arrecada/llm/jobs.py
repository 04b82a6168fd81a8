"""Corpus jobs: each applies one operator to a whole table.

Every job takes a session and the folder of the Parquet tables and returns a
DataFrame with one row per document, page or match.  Jobs that produce long
outputs (token ids, files) return digests of them, which are cheap to compare
between runs.
"""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrecada.llm import (
    byte_bpe, exact_duplicates, filter_audit, pseudonyms, quality_model, quality_rules, secret_scan,
    simhash, source_mix, token_records, vector_search, web_archive)
from arrecada.llm.frames import read_table

log = logging.getLogger(__name__)

#: Session setting with the secret key of the pseudonyms.
KEY_SETTING = "spark.arrecada.pseudonyms.key"


def pseudonym_key(spark: SparkSession) -> str:
    """The pseudonym key of this session.

    Without the setting, a random key is drawn and kept in it, so pseudonyms
    stay equal within the session, and nobody can undo them after it.
    """
    if not spark.conf.get(KEY_SETTING, None):
        log.warning("%s is not set: pseudonyms will differ from those of other sessions", KEY_SETTING)
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    ranks = byte_bpe.rank_file()
    encoded = read_table(spark, folder, "documents").select(
        "doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    ledger = quality_rules.with_ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    failed = F.col("failed_rules")
    return ledger.select(
        "doc_id", *[f"measures.{name}" for name in ("n_words", "word_chars", "n_symbols",
                                                    "n_dup_lines", "n_repeat_words")],
        (~quality_rules.passes(failed, "base")).alias("base_failed"),
        quality_rules.passes(failed).alias("kept"), "failed_rules")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A training mixture as large as the corpus, in which small sources count for more."""
    return source_mix.mix_sources(read_table(spark, folder, "documents"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymise(read_table(spark, folder, "documents"), pseudonym_key(spark))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", simhash.fingerprint_hex(F.col("fingerprint")).alias("fingerprint"),
                         "component_id")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document; a fifth of the labels is never learned from."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    scores = quality_model.quality_scores(read_table(spark, folder, "documents"),
                                          read_table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by kind and place."""
    kinds = secret_scan.KINDS
    known = kinds[:3]
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = read_table(spark, folder, "documents").select(
        "doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    by_notation = F.filter("found", lambda s: s["kind"].isin(*known))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in known],
                        F.sha2(listed(by_notation), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def document_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to record files, read them back, and return checksums."""
    index = token_records.write_records(read_table(spark, folder, "documents"))
    return token_records.read_records(index).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings most similar to every hundredth one."""
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    return vector_search.top_products(vectors, vectors.where(F.col("id") % 100 == 0))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back, and describe each record."""
    pages = read_table(spark, folder, "pages")
    records = web_archive.read_archives(web_archive.write_archives(pages))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(pages.schema["page_id"].dataType).alias("refers_to"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of every document that differ at most in white space, and the one that stays."""
    digest = F.sha2(exact_duplicates.normalised(F.col("text")), 256)
    docs = read_table(spark, folder, "documents").select("doc_id", "text", digest.alias("text_sha256"))
    return exact_duplicates.with_duplicate_groups(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove in every order, per language, with good and toxic documents lost."""
    docs = filter_audit.with_failures(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return filter_audit.audit(docs.join(labels, "doc_id", "left"), F.coalesce("lang", F.lit("")),
                              {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1})
