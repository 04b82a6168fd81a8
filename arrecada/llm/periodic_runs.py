"""Finding passages in which the same words repeat over and over.

A run is a stretch of consecutive words in which every word equals the one
``period`` words later, at least ``MIN_TURNS`` periods long, that cannot be
made longer on either side.  Collapsing a text keeps the first period of each
run and drops its repetitions.

For each period p, places p words apart are laid over the text.  A run of that
period holds two neighbouring places, and how far the words after and before
them agree gives the run's ends.  There are n/p places per period, so about
n log n pairs of places in all (the harmonic sum).

How far the words after two places agree is answered without walking there.
Only suffixes that start at places of a difference cover are sorted.  From any
two places, fewer than ``CYCLE`` words further on both are in the cover.  Up to
there words are compared; beyond it, the least common prefix between the two
suffixes' ranks holds the answer, which a sparse table of minima gives at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

#: Shortest run, in words and in periods.
MIN_WORDS, MIN_TURNS = 24, 3

#: Differences of these numbers give every remainder modulo the cycle.
CYCLE, COVER = 31, (1, 5, 11, 24, 25, 27)

#: Texts are worked on together up to about so many words, and places in groups of about so many.
WORDS_AT_ONCE, PLACES_AT_ONCE = 1 << 18, 1 << 20


def _steps_to_cover() -> np.ndarray:
    """By two places' remainders: steps until both are in the cover."""
    inside = np.isin(np.arange(CYCLE), COVER)
    steps = np.arange(CYCLE)
    turned = inside[(steps[:, None] + steps) % CYCLE]  # by remainder and steps
    return (turned[:, None] & turned[None]).argmax(axis=2)


_STEPS = _steps_to_cover()


class Extensions:
    """How far the words after any two places of a sequence agree.

    The last number of the sequence must occur nowhere else in it.
    """

    def __init__(self, words: np.ndarray):
        size = len(words)
        self._words = np.concatenate([words, np.zeros(CYCLE, words.dtype)])
        places = np.flatnonzero(np.isin(np.arange(size) % CYCLE, COVER))
        number = np.full(size + 1, len(places))
        number[places] = np.arange(len(places))
        order, ranks = self._sorted(places, number)
        self._rank = np.full(size + 1, -1)
        self._rank[places] = ranks[-1][:-1]
        common = self._neighbours(places[order], number, ranks)
        self._least = [common]
        while len(self._least[-1]) > 1 << (len(self._least) - 1):
            last, half = self._least[-1], 1 << (len(self._least) - 1)
            self._least.append(np.minimum(last[:-half], last[half:]))

    def _sorted(self, places: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The suffixes at ``places`` in order, and their ranks by 1, 2, 4, ... cycles of words.

        A cycle after a place of the cover is another one, so ranks by twice
        as many words come from pairs of ranks.
        """
        cycles = sliding_window_view(self._words.astype(">u4"), CYCLE)[places]
        keys = np.ascontiguousarray(cycles).view(f"S{4 * CYCLE}").ravel()
        ranks, reach = [], CYCLE
        while True:
            order = np.argsort(keys, kind="stable")
            ordered = keys[order]
            rank = np.zeros(len(places) + 1, np.int64)  # the last one stands for the end
            rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])]) + 1
            ranks.append(rank)
            if rank.max() >= len(places):
                return order, ranks
            keys = rank[:-1] * (len(places) + 1) + rank[number[np.minimum(places + reach, len(number) - 1)]]
            reach *= 2

    def _neighbours(self, places: np.ndarray, number: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Common words of each suffix with the next one in order."""
        one, other = places[:-1].copy(), places[1:].copy()
        for level in reversed(range(len(ranks))):
            same = ranks[level][number[one]] == ranks[level][number[other]]
            one[same] += CYCLE << level
            other[same] += CYCLE << level
        ahead = sliding_window_view(self._words, CYCLE)
        rest = np.empty(len(one), np.int64)
        for start in range(0, len(one), PLACES_AT_ONCE // CYCLE):
            part = slice(start, start + PLACES_AT_ONCE // CYCLE)
            rest[part] = (ahead[one[part]] != ahead[other[part]]).argmax(axis=1)
        return one - places[:-1] + rest

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words from ``one`` on equal those from ``other`` on, for different places."""
        steps = _STEPS[one % CYCLE, other % CYCLE]
        length, going = np.zeros(len(one), np.int64), np.arange(len(one))
        for step in range(CYCLE):
            going = going[self._words[one[going] + step] == self._words[other[going] + step]]
            length[going] += 1
            if not len(going):
                break
        # Those that agree up to the cover go on from there.
        synchronised = np.flatnonzero(length >= steps)
        shift = steps[synchronised]
        ranks = self._rank[one[synchronised] + shift], self._rank[other[synchronised] + shift]
        low, high = np.minimum(*ranks) - 1, np.maximum(*ranks) - 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            of_level = np.flatnonzero(level == k)
            least = np.minimum(self._least[k][low[of_level]], self._least[k][high[of_level] - (1 << k)])
            length[synchronised[of_level]] = shift[of_level] + least
        return length


def _repeating_places(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places whose next words come again a period later, with that period, in groups.

    The first place of a grid inside a run is followed by more than
    ``MIN_WORDS // MIN_TURNS`` words that do so, whatever the period.
    """
    padded = np.concatenate([words, np.zeros(MIN_WORDS, words.dtype)])
    places, periods, held = [], [], 0

    def group() -> tuple[np.ndarray, np.ndarray]:
        at, period = np.concatenate(places), np.repeat(*map(np.array, zip(*periods)))
        for ahead in range(1, MIN_WORDS // MIN_TURNS + 1):
            same = padded[at + ahead] == padded[at + period + ahead]
            at, period = at[same], period[same]
        return at, period

    for period in range(1, longest // MIN_TURNS + 1):
        found = np.flatnonzero(words[:-period:period] == words[period::period]) * period
        if len(found):
            places.append(found)
            periods.append((period, len(found)))
            held += len(found)
        if held > PLACES_AT_ONCE:
            yield group()
            places, periods, held = [], [], 0
    if held:
        yield group()


def _runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and period of every run, by start and period.

    ``words`` are texts of at most ``longest`` words in a row, each with a
    number of its own at its end, so no run goes beyond a text.
    """
    after = before = None
    found, ends = [], set()

    def explore(place: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Add the runs around the places; return how far the words agree with those a period later."""
        ahead = after.common(place, place + period)
        last = len(words) - 1
        back = before.common(last - place, last - place - period) - 1
        start, length = place - back, back + ahead + period
        long = length >= np.maximum(MIN_WORDS, MIN_TURNS * period)
        # Multiples of a run's period repeat it with the same ends; the smallest comes first.
        for run in zip(start[long].tolist(), length[long].tolist(), period[long].tolist()):
            if run[:2] not in ends:
                ends.add(run[:2])
                found.append(run)
        return place + ahead

    for place, period in _repeating_places(words, longest):
        if not len(place):
            continue
        if after is None:
            after = Extensions(words)
            # Backwards, the texts' end marks come first; one more number closes the last of them.
            before = Extensions(np.append(words[::-1], words.max() + 1))
        # Of neighbouring places the first is explored, then those that its agreement does not reach.
        first = np.concatenate([[True], (period[1:] != period[:-1]) | (place[1:] != place[:-1] + period[1:])])
        reached = explore(place[first], period[first])[np.cumsum(first) - 1]
        rest = place >= reached
        explore(place[rest], period[rest])
    return np.array(sorted(found, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _joined(texts: list[np.ndarray], first_mark: int) -> np.ndarray:
    """Texts in a row, each followed by a number that occurs only there."""
    parts = [part for i, text in enumerate(texts) for part in (text, [first_mark + i])]
    return np.concatenate(parts).astype(np.int64)


def runs_of(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each text, given as its words: start, length and period of its runs."""
    numbers: dict[bytes, int] = {}
    coded = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], np.int64)
             for words in texts]
    mark = len(numbers) + 1
    none = np.empty((0, 3), np.int64)
    found = [none] * len(texts)
    chosen = [i for i, text in enumerate(coded) if len(text) >= MIN_WORDS]
    # Most texts repeat nothing.  They are left out before any suffix is sorted.
    for search in (_suspects, _runs_by_text):
        if not chosen:
            break
        words = _joined([coded[i] for i in chosen], mark)
        starts = np.cumsum([0] + [len(coded[i]) + 1 for i in chosen])
        longest = max(len(coded[i]) for i in chosen)
        result = search(words, longest, starts)
        if search is _suspects:
            chosen = [chosen[i] for i in result]
        else:
            for i, runs in zip(chosen, result):
                found[i] = runs
    return found


def _suspects(words: np.ndarray, longest: int, starts: np.ndarray) -> list[int]:
    """Numbers of the texts that may have runs."""
    seen = [np.unique(np.searchsorted(starts, place, "right") - 1)
            for place, _ in _repeating_places(words, longest)]
    return np.unique(np.concatenate(seen)).tolist() if seen else []


def _runs_by_text(words: np.ndarray, longest: int, starts: np.ndarray) -> list[np.ndarray]:
    """The runs of each text, counted from its first word."""
    runs = _runs(words, longest)
    cuts = np.searchsorted(runs[:, 0], starts)
    return [runs[a:b] - [start, 0, 0] for a, b, start in zip(cuts, cuts[1:], starts)]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """``words`` joined by spaces, without the repetitions in ``runs``."""
    if len(runs):
        start, length, period = runs.T
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


_RUN_FIELDS = ("start", "length", "period")
_RESULT = StructType([
    StructField("runs", ArrayType(StructType([StructField(f, LongType()) for f in _RUN_FIELDS]))),
    StructField("collapsed", BinaryType())])


def _grouped(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in groups to work on together."""
    group, size = [], 0
    for text in texts:
        group.append((text.as_py() or b"").split())  # on bytes: ASCII white space
        size += len(group[-1])
        if size > WORDS_AT_ONCE:
            yield group
            group, size = [], 0
    yield group


@F.arrow_udf(_RESULT)
def _repetitions(texts: pa.Array) -> pa.Array:
    runs, kept = [], []
    for group in _grouped(texts):
        found = runs_of(group)
        runs += found
        kept += map(collapsed, group, found)
    flat = np.concatenate([*runs, np.empty((0, 3), np.int64)])
    fields = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], list(_RUN_FIELDS))
    ends = np.cumsum([0] + [len(r) for r in runs]).astype(np.int32)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), fields),
                                       pa.array(kept, pa.binary())], ["runs", "collapsed"])


def repetitions(text: Column) -> Column:
    """The runs of a text and the text without their repetitions.

    A struct with ``runs``, an array of ``start``, ``length`` and ``period``
    in words, counted from 0, in the order of start and period, and
    ``collapsed``, the words left, joined by one space, as UTF-8.  Words are
    cut at ASCII white space.  Null, empty and short texts have no runs; a very
    long text is worked on by itself.  Each row is looked at on its own, so
    repeated rows give equal results and an empty table gives no rows.
    """
    return _repetitions(text.cast("binary"))
