"""Many debt searches answered in one pass over the fact.

Every task gets all searches and keeps, for each of them, only the first rows
in its order, as many as its page reaches.  Only those are shuffled and ranked.
The fact is thus read once, however many searches there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from decimal import ROUND_CEILING, ROUND_FLOOR

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrecada.operators.broadcast import bounded_broadcast
from arrecada.plans.search import balance_limit, check_page, like_pattern

_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
#: Columns of the rows that tasks keep, apart from the search they answer.
KEPT = {"place": "long", "id_divida_ativa": "long", "num_cda_nk": "long", "valor_saldo": "decimal(18,2)",
        "ano_inscricao": "int", "id_natureza_sk": "int", "id_situacao_sk": "int", "prob_recuperacao": "double"}


@dataclass(frozen=True)
class Search:
    """One search with its arguments checked; balances in cents."""

    request_id: int
    number: int | None = None
    least: int | None = None
    most: int | None = None
    first_year: int | None = None
    last_year: int | None = None
    pattern: str | None = None
    by_year: bool = True
    descending: bool = True
    limit: int = 100
    offset: int = 0
    #: Keys of the types whose names match the pattern, once they are looked up.
    types: frozenset[int] | None = field(default=None, repr=False)

    @property
    def reach(self) -> int:
        return self.offset + self.limit


def parsed_search(request_id: int, numCDA: int | str | None = None, minSaldo=None, maxSaldo=None,
                  minAno: int | None = None, maxAno: int | None = None, natureza: str | None = None,
                  sort_by: str = "ano", sort_order: str = "desc", limit: int = 100, offset: int = 0) -> Search:
    """The arguments of a search; raises ``ValueError`` naming the one at fault."""
    check_page(sort_by, sort_order, limit, offset)
    try:
        number = None if numCDA in (None, "") else int(str(numCDA))
    except ValueError as exc:
        raise ValueError(f"numCDA must be a whole number: {numCDA!r}") from exc
    cents = lambda name, bound, rounding: None if bound is None else int(balance_limit(bound, rounding) * 100)
    return Search(request_id, number, cents("minSaldo", minSaldo, ROUND_CEILING),
                  cents("maxSaldo", maxSaldo, ROUND_FLOOR), minAno, maxAno,
                  like_pattern(natureza) if natureza else None, sort_by == "ano", sort_order == "desc",
                  limit, offset)


class FirstRows:
    """The first rows of one search among those seen so far."""

    def __init__(self, search: Search):
        self._search, self._parts, self._held, self._last = search, [], 0, _MOST
        self._types = np.array(sorted(search.types or ()), np.int64)

    def _matches(self, rows: dict[str, np.ndarray], place: np.ndarray) -> np.ndarray:
        s, found = self._search, place <= self._last
        for column, low, high in (("num_cda_nk", s.number, s.number), ("cents", s.least, s.most),
                                  ("ano_inscricao", s.first_year, s.last_year)):
            if low is not None:
                found &= rows[column] >= low
            if high is not None:
                found &= rows[column] <= high
        if s.least is not None or s.most is not None:
            found &= rows["known"]
        if s.types is not None:
            found &= np.isin(rows["id_natureza_sk"], self._types)
        return np.flatnonzero(found)

    def add(self, batch: pa.RecordBatch, rows: dict[str, np.ndarray]) -> None:
        """Look through a batch; ``rows`` has its columns as arrays."""
        s = self._search
        place = rows["ano_inscricao"] if s.by_year else rows["cents"]
        place = -place if s.descending else place
        if not s.by_year:  # unknown balances come first in descending order, else last
            place = np.where(rows["known"], place, _LEAST if s.descending else _MOST)
        chosen = self._matches(rows, place)
        if len(chosen):
            part = batch.take(pa.array(chosen))
            self._parts.append(pa.table({"place": place[chosen], **{c: part[c] for c in KEPT if c != "place"}}))
            self._held += len(chosen)
        if self._held > 2 * s.reach + 10_000:
            self._shorten()

    def _shorten(self) -> None:
        rows = pa.concat_tables(self._parts)
        order = np.lexsort((rows["id_divida_ativa"].to_numpy(), rows["place"].to_numpy()))[:self._search.reach]
        self._parts, self._held = [rows.take(pa.array(order))], len(order)
        if len(order) == self._search.reach:
            self._last = self._parts[0]["place"][-1].as_py()

    def rows(self) -> list[pa.RecordBatch]:
        """The rows found, at most as many as the page reaches, with the search's id."""
        if not self._parts:
            return []
        self._shorten()
        rows = self._parts[0].combine_chunks()
        return rows.add_column(0, "request_id", pa.array(
            np.full(len(rows), self._search.request_id))).to_batches()


def _with_types(searches: Sequence[Search], types: DataFrame) -> list[Search]:
    """The searches with the keys of the types that they ask for by name."""
    by_pattern = {s.pattern: None for s in searches if s.pattern}
    if by_pattern:
        matching = types.select(*[F.collect_set(F.when(F.col("nome_natureza").ilike(p), F.col("id_natureza_sk")))
                                  for p in by_pattern]).first()
        by_pattern = {p: frozenset(keys) for p, keys in zip(by_pattern, matching)}
    return [Search(**{**s.__dict__, "types": by_pattern[s.pattern]}) if s.pattern else s for s in searches]


def answer(wh: dict[str, DataFrame], searches: Sequence[Search], as_of_year: int) -> DataFrame:
    """The pages of all searches, each row with its ``request_id`` and ``position``.

    The searches are sent to every task, so their number must be bounded.
    """
    types = wh["dim_divida_natureza"].select("id_natureza_sk", "nome_natureza")
    statuses = wh["dim_cda_situacao"].select("id_situacao_sk", "cod_situacao_nk")
    searches = _with_types(searches, types)
    known = F.col("valor_saldo").isNotNull()
    rows = (wh["fact_divida_ativa"]
            .join(bounded_broadcast(types.select("id_natureza_sk")), "id_natureza_sk", "left_semi")
            .join(bounded_broadcast(statuses.select("id_situacao_sk")), "id_situacao_sk", "left_semi")
            .select(*[c for c in KEPT if c != "place"], known.alias("known"),
                    F.coalesce(F.col("valor_saldo") * 100, F.lit(0)).cast("long").alias("cents")))

    def first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [FirstRows(search) for search in searches]
        for batch in batches:
            arrays = {name: batch[name].to_numpy(zero_copy_only=False).astype(kind) for name, kind in (
                ("num_cda_nk", np.int64), ("cents", np.int64), ("ano_inscricao", np.int64),
                ("id_natureza_sk", np.int64), ("known", bool))}
            for search in found:
                search.add(batch, arrays)
        for search in found:
            yield from search.rows()

    kept = rows.mapInArrow(first_rows, ", ".join(f"{c} {t}" for c, t in {"request_id": "long", **KEPT}.items()))
    pages = kept.sparkSession.createDataFrame(
        [(s.request_id, s.offset, s.reach) for s in searches], "request_id long, offset long, reach long")
    ranked = kept.withColumn("position", F.row_number().over(
        Window.partitionBy("request_id").orderBy("place", "id_divida_ativa")))
    page = (ranked.join(F.broadcast(pages), "request_id")  # as many rows as searches
            .where((F.col("position") > F.col("offset")) & (F.col("position") <= F.col("reach"))))
    return page.join(types, "id_natureza_sk").join(statuses, "id_situacao_sk").select(
        "request_id", (F.col("position") - F.col("offset")).cast("int").alias("position"), "num_cda_nk",
        "valor_saldo", (F.lit(as_of_year) - F.col("ano_inscricao")).cast("int").alias("qtde_anos_idade_cda"),
        F.col("cod_situacao_nk").alias("agrupamento_situacao"), F.col("nome_natureza").alias("natureza"),
        F.col("prob_recuperacao").alias("score"))
