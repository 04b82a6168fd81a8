"""A learned quality score from random-indexing word vectors.

Every word has a fixed random index vector.  The vector of a word is the sum
of the index vectors of the words around it, over the whole corpus, so words
used alike get similar vectors.  It takes one pass that adds up integers.
Words share a fixed number of hashed slots, which bounds the table whatever the
vocabulary.  A document is the mean and the spread of its words' vectors, and
a small network with one hidden layer turns that into a probability, which is
calibrated by dividing the network's output by a temperature.

The word vectors and the scores cover all documents.  The network is trained
on the driver, on at most ``TRAINING_ROWS`` labelled documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from arrecada.llm.frames import stored

SLOTS = 1 << 14
DIMENSIONS = 32
#: Neighbours this far to either side count as a word's context.
REACH = 2
TRAINING_ROWS = 20_000
HIDDEN = 32
#: Words whose slot a worker remembers, and words handled at once.
REMEMBERED = 400_000
WORDS_AT_ONCE = 1 << 20

_WORD = re.compile(r"\w+|[^\w\s]+")


class _Slots(dict):
    def __missing__(self, word: str) -> int:
        slot = zlib.crc32(word.encode("utf-8", "surrogatepass")) % SLOTS
        if len(self) < REMEMBERED:
            self[word] = slot
        return slot


_slots = _Slots()


def word_slots(text: str | None) -> np.ndarray:
    """The slots of a text's words and runs of punctuation, in order."""
    words = _WORD.findall(text or "")
    return np.fromiter(map(_slots.__getitem__, words), np.int32, len(words))


def index_dimensions() -> tuple[np.ndarray, np.ndarray]:
    """Per slot, the dimensions where its index vector has 1 and where it has -1."""
    random = np.random.default_rng(1)
    plus = random.integers(0, DIMENSIONS, SLOTS)
    return plus, (plus + random.integers(1, DIMENSIONS, SLOTS)) % DIMENSIONS


def add_contexts(table: np.ndarray, slots: np.ndarray) -> None:
    """Add to ``table`` (flattened) the index vectors of each word's neighbours."""
    plus, minus = index_dimensions()
    for distance in range(1, REACH + 1):
        for word, context in ((slots[distance:], slots[:-distance]), (slots[:-distance], slots[distance:])):
            row = word.astype(np.int64) * DIMENSIONS
            table += np.bincount(row + plus[context], minlength=table.size)
            table -= np.bincount(row + minus[context], minlength=table.size)


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(SLOTS * DIMENSIONS, np.int64)
    waiting, words = [], 0
    for batch in batches:
        for text in batch.column(0):
            slots = word_slots(text.as_py())
            for start in range(0, len(slots), WORDS_AT_ONCE):
                waiting.append(slots[start:start + WORDS_AT_ONCE])
                words += len(waiting[-1])
                if words >= WORDS_AT_ONCE:
                    add_contexts(table, np.concatenate(waiting))
                    waiting, words = [], 0
    if waiting:
        add_contexts(table, np.concatenate(waiting))
    rows = table.reshape(SLOTS, DIMENSIONS)
    used = np.flatnonzero(rows.any(axis=1))
    columns = [pa.array(used, pa.int64()), *(pa.array(rows[used, d]) for d in range(DIMENSIONS))]
    yield pa.RecordBatch.from_arrays(columns, ["slot", *(f"d{d}" for d in range(DIMENSIONS))])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vectors of all slots, from the contexts in every row of a one-column frame.

    Each task sends at most one row of sums per slot.  The result has a fixed
    size of ``SLOTS`` times ``DIMENSIONS`` numbers.
    """
    names = [f"d{d}" for d in range(DIMENSIONS)]
    sums = (texts.mapInArrow(_context_sums, ", ".join(f"{c} long" for c in ["slot", *names]))
            .groupBy("slot").agg(*[F.sum(c).alias(c) for c in names]))
    vectors = np.zeros((SLOTS, DIMENSIONS), np.float32)
    for row in sums.toLocalIterator():
        vectors[row[0]] = row[1:]
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(size, 1e-9)


def features(text: Column, vectors: np.ndarray) -> Column:
    """Mean and spread of the word vectors of each text; zeros when it has no words."""
    @F.arrow_udf(ArrayType(FloatType()))
    def pooled(texts: pa.Array) -> pa.Array:
        out = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
        for row, text in zip(out, texts):
            slots, counts = np.unique(word_slots(text.as_py()), return_counts=True)
            if len(slots):
                own, weight = vectors[slots], (counts / counts.sum()).astype(np.float32)
                row[:DIMENSIONS] = weight @ own
                row[DIMENSIONS:] = np.sqrt(np.maximum(weight @ (own * own) - row[:DIMENSIONS] ** 2, 0))
        return pa.ListArray.from_arrays(
            pa.array(np.arange(len(texts) + 1) * 2 * DIMENSIONS, pa.int32()), pa.array(out.ravel()))

    return pooled(text)


@dataclass
class Network:
    """Two layers over standardised inputs, with a temperature on the output."""

    mean: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: float
    temperature: float = 1.0

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.inner + self.inner_bias)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        logit = (self.hidden(x) @ self.outer + self.outer_bias) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _loss(p: np.ndarray, y: np.ndarray) -> float:
    p = np.clip(p, 1e-9, 1 - 1e-9)
    return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


def train(x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 128) -> Network:
    """Fit the network on four fifths of the rows and its temperature on the others.

    Labels of a single kind, or none at all, give their smoothed share for
    every document.
    """
    random = np.random.default_rng(2)
    share = (y.sum() + 1) / (len(y) + 2)
    width = 2 * DIMENSIONS
    net = Network(x.mean(0) if len(x) else np.zeros(width), x.std(0) + 1e-3 if len(x) else np.ones(width),
                  random.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN),
                  float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return net
    order = random.permutation(len(y))
    held, used = order[::5], np.delete(order, np.s_[::5])
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (net.inner, net.inner_bias, net.outer, np.zeros(1))]
    step = 0
    for epoch in range(epochs):
        rate = 3e-3 * (1 - epoch / epochs)
        random.shuffle(used)
        for start in range(0, len(used), batch):
            rows = used[start:start + batch]
            inputs = (x[rows] - net.mean) / net.scale
            hidden = net.hidden(x[rows])
            error = (net.probability(x[rows]) - y[rows]) / len(rows)
            back = np.outer(error, net.outer) * (1 - hidden ** 2)
            slopes = (inputs.T @ back + 1e-4 * net.inner, back.sum(0), hidden.T @ error + 1e-4 * net.outer,
                      error.sum(keepdims=True))
            step += 1
            moves = []
            for (first, second), slope in zip(moments, slopes):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope ** 2 - second)
                moves.append(rate * first / (1 - 0.9 ** step)
                             / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8))
            net.inner -= moves[0]
            net.inner_bias -= moves[1]
            net.outer -= moves[2]
            net.outer_bias -= float(moves[3][0])
    losses = {}
    for temperature in np.geomspace(0.25, 8, 61):
        net.temperature = float(temperature)
        losses[net.temperature] = _loss(net.probability(x[held]), y[held])
    net.temperature = min(losses, key=losses.get)
    return net


def score(pooled: Column, net: Network) -> Column:
    """Probability of good quality from a column of features."""
    @F.arrow_udf(DoubleType())
    def probability(rows: pa.Array) -> pa.Array:
        x = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2 * DIMENSIONS)
        return pa.array(net.probability(x.astype(np.float64)))

    return probability(pooled)


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "quality",
                   training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per document: its id and ``score``, the probability that its label is 1.

    ``labels`` has an id and a label of 0 or 1; other labels and rows without
    a document are left out, and rows that repeat an id each count.  Of more than
    ``training_rows`` labelled rows those with the smallest hashes of their ids are used.  Null and empty texts get a
    score like any other.
    """
    vectors = word_vectors(docs.select(F.col(text_column)))
    pooled = stored(docs.select(F.col(id_column).alias("id"),
                                features(F.col(text_column), vectors).alias("features")), "quality-features")
    known = (labels.where(F.col(label_column).isin(0, 1))
             .select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")))
    sample = (pooled.join(known, "id").select("id", "label", "features")
              .orderBy(F.xxhash64("id"), "id", "label", "features").limit(training_rows))
    rows = sorted(sample.collect())
    x = np.array([r["features"] for r in rows], np.float64).reshape(-1, 2 * DIMENSIONS)
    net = train(x, np.array([r["label"] for r in rows]))
    return pooled.select(F.col("id").alias(id_column), score(F.col("features"), net).alias("score"))
