"""Exact search for the vectors with the largest inner products.

Vectors are made of whole numbers, so scores are exact.  The candidates are
dealt into groups of bounded size.  A task holds one group at a time as
columns, one per dimension, and reads the queries past it in blocks.  The
queries are stored once, in the shared work folder, and never copied per group.

A query is first held against a sample of the candidates.  Its k-th best score
there is one that the result is sure to reach, so most candidates are dropped
early in every group, and a group answers only with scores that reach it.

For each query the products are added up one block of dimensions at a time.
What the remaining dimensions can still add is at most the product of the
lengths of both remaining parts (Cauchy-Schwarz).  Candidates that cannot reach
the k-th best score any more are dropped, and the columns of the others are
compacted before the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrecada.llm.ranges import open_file, output_folder

#: Candidates that one task holds at a time, on average.
GROUP_ROWS = 1 << 16
#: Candidates that every query is held against first, and queries read at a time.
SAMPLE_ROWS, QUERIES_AT_ONCE = 2_000, 1_000
BLOCK = 16
LEAST = np.iinfo(np.int64).min


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null if any is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """Vectors as columns; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(out.T)


class Candidates:
    """A group of vectors by dimension, with the lengths of their remaining parts."""

    def __init__(self, ids: np.ndarray, columns: np.ndarray, block: int = BLOCK):
        self.ids, self.columns, self.block = ids, columns, block
        self.starts = range(0, max(len(columns), 1), block)
        self.rest = np.stack([self._length(columns[start + block:]) for start in self.starts])

    @staticmethod
    def _length(columns: np.ndarray) -> np.ndarray:
        return np.sqrt((columns.astype(np.float64) ** 2).sum(axis=0))

    def best(self, query_id: int, query: np.ndarray, k: int, least: int = LEAST
             ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best candidates other than the query, ties to smaller ids.

        Only those that score ``least`` or more are looked for.
        """
        alive = np.flatnonzero(self.ids != query_id)
        scores, columns = np.zeros(len(alive), np.int64), None
        for start, rest in zip(self.starts, self.rest):
            stop = start + self.block
            if columns is None:
                scores += query[start:stop] @ self.columns[start:stop][:, alive]
            else:
                scores += query[start:stop] @ columns[start:stop]
            if stop >= len(query) or not len(alive):
                continue
            # One more for rounding: bounds are floating point, scores are whole.
            open_part = rest[alive] * self._length(query[stop:, None])[0] * (1 + 1e-12) + 1
            kth = np.partition(scores - open_part, -k)[-k] if len(alive) > k else LEAST
            stays = scores + open_part >= max(kth, least)
            if 2 * np.count_nonzero(stays) < len(stays):
                columns = (self.columns[:, alive] if columns is None else columns)[:, stays]
                alive, scores = alive[stays], scores[stays]
        alive, scores = alive[scores >= least], scores[scores >= least]
        top = np.lexsort((self.ids[alive], -scores))[:k]
        return self.ids[alive][top], scores[top]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Candidates]:
    """The groups of candidates in batches that are sorted by group."""
    def candidates() -> Candidates:
        held = pa.Table.from_batches(waiting).combine_chunks()
        return Candidates(held["id"].to_numpy(), _matrix(held["vector"].combine_chunks()))

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        groups = batch["group"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(batch)]
        for start, stop in zip(cuts, cuts[1:]):
            if waiting and waiting[-1]["group"][0].as_py() != groups[start]:
                yield candidates()
                waiting = []
            waiting.append(batch.slice(start, stop - start))
    if waiting:
        yield candidates()


def _answers(candidates: Candidates, queries: pa.RecordBatch, k: int
             ) -> list[tuple[np.ndarray, np.ndarray]]:
    columns = _matrix(queries["vector"], len(candidates.columns))[:len(candidates.columns)]
    return [candidates.best(query, columns[:, n], k, least) for n, (query, least) in enumerate(
        zip(queries["id"].to_numpy(), queries["least"].to_numpy()))]


def _search(k: int, query_files: list[str]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidates in _groups(batches):
            for path in query_files:
                with open_file(path) as file:
                    for queries in parquet.ParquetFile(file).iter_batches(QUERIES_AT_ONCE):
                        found = _answers(candidates, queries, k)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.repeat(queries["id"].to_numpy(), [len(ids) for ids, _ in found])),
                             pa.array(np.concatenate([ids for ids, _ in found])),
                             pa.array(np.concatenate([scores for _, scores in found]))],
                            ["query_id", "vec_id", "score"])
    return search


def _with_least_scores(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``queries`` with ``least``: a score that their k-th best vector is sure to reach.

    It comes from the vectors with the smallest hashes, which every task gets.
    """
    sample = vectors.orderBy(F.xxhash64("id", "vector"), "id").limit(SAMPLE_ROWS).toArrow()
    candidates = Candidates(sample["id"].to_numpy(), _matrix(sample["vector"].combine_chunks()))

    def least_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _answers(candidates, batch.append_column("least", pa.array(np.full(len(batch), LEAST))), k)
            least = [int(scores[-1]) if len(scores) == k else int(LEAST) for _, scores in found]
            yield batch.append_column("least", pa.array(least, pa.int64()))

    return queries.mapInArrow(least_scores, "id long, vector array<long>, least long")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10,
                 group_rows: int = GROUP_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query.

    Both frames have a whole-number ``id`` and a ``vector`` of whole numbers,
    whose products must fit 64 bits.  Rows where either is null take no part,
    and a query never finds rows with its own id.  Missing components of
    shorter vectors count as 0.  An id queried with several vectors is queried
    with the smallest.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; of equal scores the smaller ``vec_id`` ranks first.  Without
    vectors or queries there are no rows.
    """
    spark = vectors.sparkSession
    known = F.col("id").isNotNull() & F.col("vector").isNotNull()
    tidy = lambda df: df.select(F.col("id").cast("long").alias("id"),
                                F.col("vector").cast("array<long>").alias("vector")).where(known)
    vectors = tidy(vectors)
    queries = tidy(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = output_folder(spark, "vector-queries")
    _with_least_scores(queries, vectors, k).write.parquet(asked)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = max(tasks, -(-vectors.count() // group_rows))
    dealt = vectors.withColumn("group", F.pmod(F.xxhash64("id", "vector"), F.lit(groups)).cast("int"))
    found = (dealt.repartition(groups, "group").sortWithinPartitions("group")
             .mapInArrow(_search(k, spark.read.parquet(asked).inputFiles()), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
