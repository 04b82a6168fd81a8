"""Repeated passages, repeated documents and what a chain of filters removes, by plain definitions."""
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrecada.llm import exact_duplicates, filter_audit, jobs, periodic_runs

SPACE = "[\x20\x09-\x0d]+"


def words_of(text):
    return [w for w in re.split(SPACE, text or "") if w]


def plain_runs(words):
    """Every run by walking along the words once per period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            if place - start + period >= max(24, 3 * period):
                found.setdefault((start, place - start + period), period)
            place += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def random_words(draw):
    words = []
    for _ in range(draw.randrange(6)):
        passage = [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randrange(1, 30))]
        words += passage * draw.choice([1, 1, 2, 3, 6]) + [b"a"] * draw.choice([0, 0, 50])
    return words


def test_cover_reaches_every_pair_of_places():
    differences = {(a - b) % periodic_runs.CYCLE for a in periodic_runs.COVER for b in periodic_runs.COVER}
    assert differences == set(range(periodic_runs.CYCLE))


def test_common_words_after_two_places():
    draw = random.Random(2)
    words = np.array([draw.choice([1, 1, 1, 2]) for _ in range(400)] * 3 + [9], np.int64)
    one, other = np.array([p for p in permutations(range(0, 1201, 13), 2)]).T

    def plain(a, b):
        return next(i for i in range(len(words)) if words[a + i] != words[b + i])

    found = periodic_runs.Extensions(words).common(one, other)
    assert found.tolist() == [plain(a, b) for a, b in zip(one, other)]


def test_runs_by_definition():
    draw = random.Random(3)
    for _ in range(60):
        texts = [random_words(draw) for _ in range(draw.randrange(1, 10))]
        for words, runs in zip(texts, periodic_runs.runs_of(texts)):
            assert [tuple(r) for r in runs.tolist()] == plain_runs(words)


def test_repetitions_of_odd_texts(spark):
    texts = [None, "", " \n", "one", "x y " * 40, "la " * 100_000, "a b c " * 8 + "end " + "d e\t" * 30]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "start int, text string")
    rows = docs.select("start", "text", periodic_runs.repetitions(F.col("text")).alias("r")).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        runs = [tuple(r) for r in row.r.runs]
        words = words_of(row.text)
        assert runs == (plain_runs(words) if len(words) < 1000 else [(0, 100_000, 1)])
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = [w for i, w in enumerate(words) if i not in dropped]
        assert bytes(row.r.collapsed).decode() == " ".join(left)
    assert docs.where("false").select(periodic_runs.repetitions(F.col("text"))).count() == 0


ODD_TEXTS = [None, "", " ", "\n\t ", "same text", "same \n text", "same text ", "x" * 300 + "a", "x" * 300 + "b",
             "x" * 300 + "a", "y" * 2_000_000, "y" * 2_000_000]


def test_duplicate_groups_by_definition(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice(ODD_TEXTS), draw.randrange(9), "other") for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, digest int, KEPT string")
    normal = {i: re.sub(SPACE, " ", text or "") for i, text, *_ in rows}
    size, first = Counter(normal.values()), {}
    for i, text in normal.items():
        first.setdefault(text, i)
    found = exact_duplicates.with_duplicate_groups(docs)
    assert found.columns == ["doc_id", "digest", "keep_id", "group_size", "kept"]
    assert sorted(map(tuple, found.collect())) == [
        (i, digest, first[normal[i]], size[normal[i]], first[normal[i]] == i) for i, _, digest, _ in rows]
    assert exact_duplicates.with_duplicate_groups(docs.where("false")).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")],
                                 "doc_id int, text string")
    rows = exact_duplicates.with_duplicate_groups(docs).collect()
    assert Counter((r.keep_id, r.group_size, r.kept) for r in rows) == {
        (1, 3, True): 1, (1, 3, False): 2, (None, 2, True): 1, (None, 2, False): 1}


def test_rare_groups_are_found_when_every_bit_is_shared(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "BITMAP_PARTS", 1)
    monkeypatch.setattr(exact_duplicates, "PART_BITS", 2)
    monkeypatch.setattr(exact_duplicates, "FREQUENT", 2)
    docs = spark.createDataFrame([(i, str(i % 40 if i < 60 else 7)) for i in range(200)], "doc_id int, text string")
    sizes = {r.doc_id: r.group_size for r in exact_duplicates.with_duplicate_groups(docs).collect()}
    assert sizes == {i: {7: 142}.get(i % 40 if i < 60 else 7, 2 if i % 40 < 20 else 1) for i in range(200)}


def plain_audit(docs, order):
    """Kept, removed, redundant, failing only this filter and good documents lost, step by step."""
    left = docs
    for letter in order:
        removed = [d for d in left if letter in d[0]]
        left = [d for d in left if letter not in d[0]]
        yield (len(left), len(removed), sum(letter in d[0] for d in docs) - len(removed),
               sum(d[0] == {letter} for d in docs), sum(d[1] for d in removed))


def plain_failures(docs):
    seen = set()
    for number, text in sorted(docs):
        words = words_of(text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        yield number, {letter for letter, failed in fails.items() if failed}


def test_filter_audit_by_definition(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "lang").collect()
    good = {r.doc_id for r in spark.read.parquet(f"{odd_dir}/labels.parquet").where("quality = 1").collect()}
    failures = dict(plain_failures([(r.doc_id, r.text or "") for r in rows]))
    found = {(r.part, r.filter_order, r.step): r for r in jobs.filter_order_audit(spark, odd_dir).collect()}
    parts = {r.lang or "" for r in rows}
    assert len(found) == 600 * len(parts)
    for part in parts:
        docs = [(failures[r.doc_id], r.doc_id in good) for r in rows if (r.lang or "") == part]
        total = Counter()
        for order in permutations("ABCDE"):
            for step, expected in enumerate(plain_audit(docs, order), 1):
                row = found[part, "".join(order), step]
                assert expected == (row.kept, row.removed, row.redundant, row.unique_fails, row.good_lost)
                total[order[step - 1]] += row.removed
        assert all(r.shapley == total[r.filter_order[r.step - 1]] for r in found.values() if r.part == part)


def test_filter_audit_of_repeated_ids_and_of_nothing(spark):
    docs = spark.createDataFrame([(2, "a", 1), (1, "a", 1), (1, "a", 1), (None, "a", 1), (3, None, 1), (4, "", 1)],
                                 "doc_id int, text string, failures int")
    found = filter_audit.with_failures(docs)
    copies = sorted((r.doc_id or 0, bool(r.failures & filter_audit.COPY)) for r in found.collect())
    assert copies == [(0, False), (1, False), (1, False), (2, True), (3, False), (4, True)]
    assert filter_audit.audit(found.where("false"), F.lit("all"), {}).count() == 0


def test_wide_numbers_hold_large_counts():
    total = sum(wide * (2**40 + mask) for mask in range(32) for wide in [filter_audit.wide_number(mask, 5)])
    plain = sum((2**40 + mask) * filter_audit.fields(filter_audit.wide_number(mask, 5), 5) for mask in range(32))
    assert (filter_audit.fields(total, 5) == plain).all()
