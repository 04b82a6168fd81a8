"""Corpus operators that write files, search or learn."""
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from arrecada.llm import quality_model, token_records, vector_search, web_archive


def _crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_checksums_by_definition():
    assert _crc32c(b"123456789") == 0xE3069283
    draw = random.Random(1)
    for word in (np.dtype("<u2"), np.dtype("<u4")):
        records = [draw.randbytes(word.itemsize * n) for n in (1, 2, 3, 7, 8, 9, 100, 1)]
        masked = [(((c >> 15) | (c << 17)) + 0xA282EAD8) & 0xFFFFFFFF for c in map(_crc32c, records)]
        sizes = np.array([len(r) // word.itemsize for r in records])
        assert token_records.masked_checksums(np.frombuffer(b"".join(records), word), sizes).tolist() == masked
    frames = token_records.framed(records)
    assert token_records.unframed(frames) == records
    with pytest.raises(ValueError):  # a byte changed on purpose
        token_records.unframed([frames[0][:-5] + bytes([frames[0][-5] ^ 1]) + frames[0][-4:]])


def test_records_read_back_in_order(spark):
    docs = spark.createDataFrame([(3, "c c", 1), (1, "a", 2), (2, None, 3), (1, "a", 2), (None, "é 中", 4)],
                                 "doc_id long, text string, part int")
    rows = token_records.read_records(token_records.write_records(docs)).orderBy("start").collect()
    assert [r.id for r in rows] == [None, 1, 1, 2, 3]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(5)]
    assert all(len(r.ids) == 4 * r.n_tokens and r.ids[-4:] == b"\x01\0\0\0" for r in rows)
    assert rows[3].n_tokens == 1
    assert token_records.read_records(token_records.write_records(docs.limit(0))).count() == 0


def test_top_products_by_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-1000, 1000, (600, 40))
    vectors[50:300] = vectors[50]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1]), (600, None), (601, [5, 5])]
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    found = vector_search.top_products(frame, frame.where("id % 100 = 0"), 10).collect()
    full = np.vstack([vectors, np.zeros((2, 40), int)])
    full[601, :2] = 5
    expected = []
    for q in range(0, 600, 100):
        ids = np.array([i for i in range(602) if i not in (q, 600)])
        scores = full[ids] @ full[q]
        best = np.lexsort((ids, -scores))[:10]
        expected += [(q, n + 1, int(ids[b]), int(scores[b])) for n, b in enumerate(best)]
    assert sorted(map(tuple, found)) == expected
    small_groups = vector_search.top_products(frame, frame.where("id % 100 = 0"), 10, group_rows=30)
    assert sorted(map(tuple, small_groups.collect())) == expected
    nothing = frame.where("false")
    assert not vector_search.top_products(nothing, frame).collect() + vector_search.top_products(frame, nothing).collect()
    odd = spark.createDataFrame([([0.5, -0.001],), ([float("nan")],), ([None],), (None,), ([],)], "v array<float>")
    assert [r[0] for r in odd.select(vector_search.whole_numbers(F.col("v"))).collect()] == [[512, -2], None, None, None, []]


def test_archives_read_back(spark):
    pages = spark.createDataFrame(
        [(1, "http://a/é b", "same"), (2, None, "same"), (3, "http://c", None), (4, "u\r\nX: y", ""), (5, "d", "x\r\n\r\ny é"),
         (None, "e", "same")], "page_id long, url string, html string")
    index = web_archive.write_archives(pages)
    rows = {r.page_id: r for r in web_archive.read_archives(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", "2"), None: ("revisit", "2"), 2: ("response", None), 3: ("revisit", "4"),
        4: ("response", None), 5: ("response", None)}
    assert bytes(rows[5].payload).decode() == "x\r\n\r\ny é" and rows[1].payload_bytes == 4
    assert hashlib.sha1(b"same").digest() == __import__("base64").b32decode(rows[1].payload_digest)
    large = web_archive.read_archives(web_archive.write_archives(pages, min_bytes=1)).where("page_id in (3, 4)")
    assert {r.record_type for r in large.collect()} == {"response"}
    assert web_archive.read_archives(index.where("page_id = 5")).count() == 1


def test_quality_scores_on_held_out_documents(spark):
    draw = random.Random(3)
    good = lambda: " ".join(draw.choice(["the", "cat", "sat", "on", "a", "mat"]) for _ in range(60))
    bad = lambda: " ".join(draw.choice(["buy", "###", "now", "$$$", "cheap"]) for _ in range(60))
    docs = [(i, good() if i % 3 else bad(), "x") for i in range(400)] + [(400, None, "x"), (401, "", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, features string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(7, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_model.quality_scores(frame, labels).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 400)) > 195
    assert {r.score for r in quality_model.quality_scores(frame, labels.limit(0)).collect()} == {0.5}


def test_pipeline_on_odd_tables(spark, odd_dir):
    kept = corpus_pipeline.run(spark, odd_dir)
    assert kept.columns == ["doc_id", "source", "token_ids"] and 0 < kept.count() < 2000
    assert kept.where("size(token_ids) = 0").count() == 0
