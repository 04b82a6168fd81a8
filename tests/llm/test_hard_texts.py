"""Corpus operators on texts that are hard to search, and on high repetition rates."""
import random
import time

import pytest
from pyspark.sql import functions as F

from arrecada.llm import pseudonyms, ranges, secret_scan, source_mix

SECONDS = 20


def test_secret_scan_of_long_names_and_lists_takes_seconds():
    draw = random.Random(8)
    # Made-up texts: no name, digest or key in them belongs to anything.
    key = "".join(draw.choices(secret_scan.ALPHABETS["base64"][:62], k=40))
    digests = [f"{draw.getrandbits(256):064x}" for _ in range(100_000)]
    start = time.monotonic()
    name = "2024-" + "the-" * 5_000 + "x9"
    assert not list(secret_scan.secrets(name))
    assert [text[a:b] for text in [f"some/path-with-names/{key}/and-more"]
            for _, a, b in secret_scan.secrets(text)] == [key]
    found = list(secret_scan.secrets("\n".join(digests)))
    assert len(found) == len(digests) and {kind for kind, _, _ in found} == {"hex"}
    assert not list(secret_scan.secrets("x" * 10_000_000))
    assert time.monotonic() - start < SECONDS


def test_taken_spans_by_definition():
    draw = random.Random(9)
    for _ in range(200):
        spans = [(a, a + draw.randrange(1, 9)) for a in (draw.randrange(60) for _ in range(12))]
        taken, used = secret_scan.Taken(spans[:6]), {p for a, b in spans[:6] for p in range(a, b)}
        for a, b in spans[6:]:
            free = used.isdisjoint(range(a, b))
            assert taken.take(a, b) == free
            used |= set(range(a, b)) if free else set()


def test_pseudonyms_in_long_texts_take_seconds(spark):
    # Made-up addresses.
    address = "ana@" + ".".join(["part"] * 50_000)
    texts = [address, "x" * 10_000_000, "1" * 1_000_000, None, "", f"{address} and bia@example.com"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string").repartition(2)
    start = time.monotonic()
    rows = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, "key").collect()}
    assert time.monotonic() - start < SECONDS
    assert [rows[i] for i in (1, 2, 3, 4)] == texts[1:5]
    assert rows[0].startswith("user-") and rows[5].startswith(rows[0] + " and user-")
    assert pseudonyms.pseudonymise(docs.where("false"), "key").count() == 0


def test_social_security_numbers_stay_possible_and_different(spark):
    # Made-up numbers: every possible one of one area and group.
    numbers = spark.range(1, 10_000).select(F.format_string("123-45-%04d", "id").alias("text"))
    made = [r.text for r in pseudonyms.pseudonymise(numbers, "key").collect()]
    assert len(set(made)) == len(made) == 9_999
    assert all(n[:3] not in ("000", "666") and n[0] != "9" and n[4:6] != "00" and n[7:] != "0000" for n in made)


def test_high_rates_are_drawn_in_parts(spark):
    docs = spark.range(2_000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"),
                                     F.when(F.col("id") == 0, "small").otherwise("large").alias("source"))
    mixed = source_mix.mix_sources(docs, {"small": 1.0, "large": 1.0}, total_chars=80_000)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    # 40,000 copies of the one document of a source: a Poisson number within five deviations.
    assert abs(counts["small"] - 40_000) < 1_000 and abs(counts["large"] - 40_000) < 1_000
    per_document = mixed.where("source = 'large'").groupBy("doc_id").count()
    spread = per_document.agg(F.avg("count").alias("mean"), F.variance("count").alias("variance")).first()
    assert abs(spread["variance"] / spread["mean"] - 1) < 0.2


def test_file_addresses():
    assert ranges.file_address("/data/x") == "/data/x"
    assert ranges.file_address("file:/data/x") == ranges.file_address("file:///data/x") == "file:///data/x"
    assert ranges.file_address("s3a://bucket/x") == "s3://bucket/x"
    with pytest.raises(ValueError, match="ftp"):
        ranges.file_address("ftp://host/x")
