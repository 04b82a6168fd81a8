"""Finding secrets in text: known notations, and strings that look random.

Passwords and tokens in assignments, access keys and long hexadecimal strings
are found by their notation.  Other secrets show only in that their characters
look drawn at random.  For each long enough run of key characters, or its parts
between separators, the smallest encoding that has all of them is taken
(hexadecimal, base32, base36, base64), and three statistics are worked out:

- chi-squared: how unevenly the characters use the encoding's alphabet,
- runs: how often neighbours change between lower-case letters, upper-case
  letters and digits,
- serial correlation: how much a character's place in the alphabet tells about
  the next one's.

A secret must pass all three as a random string.  It must also be unlike
written words, which is a question of length: short words pass by chance.  So
the chi-squared value also gets a p-value for text made of words, and the runs
of one document are reported only as far as the Benjamini-Hochberg procedure
keeps the expected share of false discoveries below ``FALSE_SHARE``.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: Notations in the order in which they are listed when they start together.
ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ASSIGN_LENGTH = 6
#: Runs of key characters with a digit among them; shorter ones say too little.
_RANDOM_LENGTH = 20
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{_RANDOM_LENGTH},}}={{0,2}}")
_BETWEEN = re.compile("[^+/]+"), re.compile("[^_-]+")
#: Written words of a path or a name before and after a key.
_WORDS_BEFORE = re.compile("(?:[+/]?[A-Z]?[a-z]{2,}[+/_-])*")
#: Those after a key, read backwards from the end.
_WORDS_AFTER = re.compile("[+/]?(?:[a-z]{2,}[A-Z]?[+/_-])+")
_DIGIT = re.compile("[0-9]")

#: Encodings from the smallest alphabet to the largest.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "BASE36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
_PLACES = {name: {c: i for i, c in enumerate(chars)} for name, chars in ALPHABETS.items()}
#: A random string fails one of its tests this rarely.
RANDOM_FAILS = 0.001
FALSE_SHARE = 0.01
#: Sum of squared letter frequencies of written words, about the same in
#: English, French, German and Spanish.
WORD_REPEATS = 0.07


def _above(z: float) -> float:
    """Chance that a standard normal number is above ``z``."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def _chi_squared(value: str, size: int) -> float:
    return sum(n * n for n in Counter(value).values()) * size / len(value) - len(value)


def _character_class(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def encoding_of(value: str) -> str | None:
    """The smallest encoding whose alphabet has all characters of ``value``."""
    used = set(value.rstrip("="))
    return next((name for name, places in _PLACES.items() if used <= places.keys()), None)


def tests(value: str, encoding: str) -> tuple[float, float, float, float]:
    """P-values of ``value``: three as a random string, and the last as written words."""
    value = value.rstrip("=")
    places, n = _PLACES[encoding], len(value)
    size = len(places)
    # The cube root of chi-squared over its degrees of freedom is nearly normal (Wilson, Hilferty).
    chi, spread = _chi_squared(value, size), 2 / (9 * (size - 1))
    uniform = _above(((max(chi, 0) / (size - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(spread))

    shares = [c / size for c in Counter(map(_character_class, ALPHABETS[encoding])).values()]
    classes = list(map(_character_class, value))
    changes = sum(a != b for a, b in zip(classes, classes[1:]))
    p = 1 - sum(s * s for s in shares)
    runs = 2 * _above(abs(changes - (n - 1) * p) / math.sqrt((n - 1) * p * (1 - p)))

    at = [places[c] for c in value]
    mean = sum(at) / n
    variance = sum((x - mean) ** 2 for x in at)
    serial = sum((a - mean) * (b - mean) for a, b in zip(at, at[1:])) / variance if variance else 1.0
    correlation = 2 * _above(abs(serial + 1 / n) * math.sqrt(n))

    # Words repeat letters: their chi-squared is larger by (size * repeats - 1) per character.
    more = max(size * WORD_REPEATS - 1, 0.25) * (n - 1)
    mean_words, spread_words = size - 1 + more, math.sqrt(2 * (size - 1) + 4 * more)
    no_digit = (1 - sum(c.isdigit() for c in ALPHABETS[encoding]) / size) ** n
    digits = sum(map(str.isdigit, value))
    words = _above((mean_words - chi) / spread_words) * (no_digit if digits > 1 else 1.0)
    return uniform, runs, correlation, words


def parts(run: str) -> set[tuple[int, int]]:
    """Where ``run`` has long enough strings between the separators of a path or a name.

    A separator can also be a character of a key, so the parts between slashes
    and those between dashes are both taken, without written words at their ends.
    """
    found = set()
    for between in _BETWEEN:
        for match in between.finditer(run):
            start = _WORDS_BEFORE.match(run, *match.span()).end()
            words = _WORDS_AFTER.match(run[start:match.end()][::-1])
            found.add((start, match.end() - (words.end() if words else 0)))
    return {(start, end) for start, end in found
            if end - start >= _RANDOM_LENGTH and _DIGIT.search(run, start, end)} - {(0, len(run))}


class Taken:
    """Parts of a text that are spoken for: separate spans in order."""

    def __init__(self, spans: Iterable[tuple[int, int]] = ()):
        self._starts: list[int] = []
        self._ends: list[int] = []
        for start, end in sorted(spans):
            if self._ends and start < self._ends[-1]:
                self._ends[-1] = max(end, self._ends[-1])
            else:
                self._starts.append(start)
                self._ends.append(end)

    def take(self, start: int, end: int) -> bool:
        """Take a span if all of it is free."""
        at = bisect_left(self._starts, end)  # spans from here on start behind it
        if at and self._ends[at - 1] > start:
            return False
        self._starts.insert(at, start)
        self._ends.insert(at, end)
        return True


def random_spans(text: str) -> list[tuple[int, int]]:
    """Where ``text`` has strings that look random, as discovered among all that were tested.

    A run that does not look random as a whole, or fits no encoding, is tested
    in its parts.  Of overlapping strings the longest is given.
    """
    found, tried = [], 0

    def looks_random(start: int, end: int) -> bool:
        nonlocal tried
        value = text[start:end]
        encoding = encoding_of(value)
        if not encoding:
            return False
        tried += 1
        *as_random, as_words = tests(value, encoding)
        if min(as_random) < RANDOM_FAILS / 3:
            return False
        found.append((as_words, start, end))
        return True

    for match in _CANDIDATE.finditer(text):
        if _DIGIT.search(match.group()) and not looks_random(*match.span()):
            for start, end in parts(match.group()):
                looks_random(match.start() + start, match.start() + end)
    found.sort()
    last = max((i for i, f in enumerate(found, 1) if f[0] <= FALSE_SHARE * i / tried), default=0)
    taken = Taken()
    longest_first = sorted(found[:last], key=lambda f: (f[1] - f[2], f[1]))
    return [(start, end) for _, start, end in longest_first if taken.take(start, end)]


def secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every secret in ``text``; random strings only outside the others."""
    known = []
    known += [(ASSIGN, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _ASSIGN_LENGTH]
    known += [(ACCESS, *m.span()) for m in _ACCESS.finditer(text)]
    known += [(HEX, *m.span()) for m in _HEX.finditer(text)]
    yield from known
    taken = Taken((start, end) for _, start, end in known)
    for start, end in random_spans(text):
        if taken.take(start, end):
            yield RANDOM, start, end


_SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                               StructField("end", IntegerType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@F.arrow_udf(_SPANS)
def secret_spans(texts: pa.Array) -> pa.Array:
    """Secrets of a text column: an array of structs with ``kind``, ``start`` and ``end``.

    Positions count characters; the end is exclusive.  Spans are in the order
    of their starts, then of ``KINDS``.  Null and empty texts have none.
    """
    found = (sorted(secrets(t.as_py() or ""), key=lambda s: (s[1], KINDS.index(s[0]))) for t in texts)
    return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in spans] for spans in found],
                    _ARROW_SPANS)
