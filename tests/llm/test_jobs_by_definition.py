"""Every column of the corpus jobs, by plain definitions over a small copy of the tables with odd rows."""
import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from arrecada.llm import byte_bpe, jobs, text_pieces

SPACE = "[\x20\x09-\x0d]+"


def sha256(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def words_of(text):
    return [w for w in re.split(SPACE, text) if w]


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}


def rows_by_id(df):
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def test_encoded_documents(spark, odd_dir, texts):
    ranks = byte_bpe.Vocabulary(byte_bpe.rank_file()).ids
    encoding = tiktoken.Encoding("test", pat_str=text_pieces.BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})
    ids = {i: encoding.encode_ordinary(text) for i, text in texts.items()}
    assert rows_by_id(jobs.encoded_documents(spark, odd_dir)) == {
        i: (len(ids[i]), sha256(" ".join(map(str, ids[i]))), sha256(text)) for i, text in texts.items()}


def test_document_quality_rules(spark, odd_dir, texts):
    found = rows_by_id(jobs.document_quality_rules(spark, odd_dir))
    for i, text in texts.items():
        words, lines = words_of(text), [line for line in text.split("\n") if words_of(line)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)})
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        assert found[i][:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and found[i][6])


def test_document_quality_scores(spark, odd_dir, texts):
    found = rows_by_id(jobs.document_quality_scores(spark, odd_dir))
    assert found.keys() == texts.keys()
    for i, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == int(score >= 0.3)


def test_document_secrets(spark, odd_dir, texts):
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
    found = rows_by_id(jobs.document_secrets(spark, odd_dir))
    for i, text in texts.items():
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        kinds = Counter(kind for _, _, kind, _ in spans)
        assert found[i][:4] == (kinds["assign"], kinds["access"], kinds["hex"], sha256(",".join(listed)))
        assert set(listed) <= set(found[i][4].split(","))


def test_document_token_records(spark, odd_dir, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    expected, start = {}, 0
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 1]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert rows_by_id(jobs.document_token_records(spark, odd_dir)) == expected


def test_similar_embeddings(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    usable = [r for r in rows if r.embedding is not None
              and all(x is not None and np.isfinite(x) for x in r.embedding)]
    vectors = {r.vec_id: np.floor(np.array(r.embedding, np.float64) * 1024).astype(np.int64) for r in usable}
    expected = []
    for query in (i for i in vectors if i % 100 == 0):
        scores = sorted((-int(v @ vectors[query]), i) for i, v in vectors.items() if i != query)[:10]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    found = jobs.similar_embeddings(spark, odd_dir).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_archived_pages(spark, odd_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    last = {}
    for i in sorted(pages):
        last[pages[i]] = i
    assert rows_by_id(jobs.archived_pages(spark, odd_dir)) == {
        i: (len(html), base64.b32encode(hashlib.sha1(html).digest()).decode(),
            *(("response", None) if last[html] == i else ("revisit", last[html]))) for i, html in pages.items()}


def test_near_duplicate_documents(spark, odd_dir, texts):
    prints = {}
    for i, text in texts.items():
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], np.uint64)
        bits = [(hashes >> np.uint64(b) & np.uint64(1)).sum() * 2 > len(hashes) for b in range(64)]
        prints[i] = sum(1 << b for b, is_set in enumerate(bits) if is_set)
    distinct = sorted(set(prints.values()))
    group = {p: p for p in distinct}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for n, p in enumerate(distinct):
        for q in distinct[:n]:
            if (p ^ q).bit_count() <= 2:
                group[root(p)] = root(q)
    first = {}
    for i in sorted(texts):
        first.setdefault(root(prints[i]), i)
    assert rows_by_id(jobs.near_duplicate_documents(spark, odd_dir)) == {
        i: (f"{p:016x}", first[root(p)]) for i, p in prints.items()}
