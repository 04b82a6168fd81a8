"""Byte-level BPE encoding and decoding with a table of last tokens.

Merging by rank gives every byte string one encoding, and the encoding of a
longer string is valid exactly when every two neighbouring tokens, encoded
together, stay as they are.  So each prefix of a string has a single possible
last token.  ``PrefixTable`` stores it per prefix: the encoding is read off
from the end, appended bytes only add entries, and after an edit entries are
made anew only until they agree with the old ones again.

``encode`` and ``decode`` apply this to columns.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from arrecada.llm.text_pieces import BYTE_LEVEL, Splitter

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pieces whose encoding a worker remembers.
REMEMBERED = 400_000


def rank_file(path: str | None = None) -> bytes:
    """The contents of a rank file, by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


class Vocabulary:
    """Token ids, which are also merge ranks, of byte strings."""

    def __init__(self, file: bytes):
        pairs = (line.split() for line in file.splitlines() if line)
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.bytes = {i: token for token, i in self.ids.items()}
        self.table = np.full(max(self.bytes) + 1, None, object)  # the same, by position
        for i, token in self.bytes.items():
            self.table[i] = token
        self.longest = max(map(len, self.ids))
        self.finder = ahocorasick.Automaton()  # of characters 0 to 255, one for each byte
        for token, i in self.ids.items():
            self.finder.add_word(token.decode("latin-1"), (len(token), i))
        self.finder.make_automaton()
        self._halves: dict[int, list[int]] = {}
        self.known: dict[tuple[int, int], bool] = {}  # what ``stays`` found

    def merged(self, data: bytes, down_to: int = 1) -> list[int]:
        """Encoding by the definition: merge the neighbours of lowest rank, leftmost first,
        as long as there are more than ``down_to`` parts."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > down_to:
            ranks = [self.ids.get(a + b, len(self.ids)) for a, b in zip(parts, parts[1:])]
            low = min(ranks)
            if low == len(self.ids):
                break
            at = ranks.index(low)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ids[p] for p in parts]

    def halves(self, token: int) -> list[int]:
        """The two tokens whose merge made ``token``."""
        found = self._halves.get(token)
        if found is None:
            found = self._halves[token] = self.merged(self.bytes[token], down_to=2)
        return found

    def stays(self, left: int, right: int) -> bool:
        """Whether two tokens, written next to each other, encode to themselves.

        Merges happen in rising order of rank, single bytes having the lowest.
        So undo the later merge on either side of the seam, again and again: if
        the neighbours at the seam could merge before what was undone last, they
        would have, and the two tokens would never have come about.
        """
        pair, undone, stays = (left, right), len(self.ids), None
        while stays is None:
            seam = self.ids.get(self.bytes[left] + self.bytes[right])
            if seam is not None and seam < undone:
                stays = False
            elif len(self.bytes[max(left, right)]) == 1:
                stays = True
            elif left > right:
                undone, left = left, self.halves(left)[1]
            else:  # of equal merges the left one comes first, and so does the seam's
                undone, right = right + 1, self.halves(right)[0]
        if len(self.known) < REMEMBERED:
            self.known[pair] = stays
        return stays


class PrefixTable:
    """The last token of every prefix of a byte string."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def _fill(self, data: bytes, last: list[int], enough: Callable[[int], bool] | None = None) -> None:
        """Adds to ``last`` what is missing for ``data``, until ``enough`` says so of an entry."""
        known, stays, done = self.vocabulary.known.get, self.vocabulary.stays, len(last)
        first = max(0, done - self.vocabulary.longest)
        for end, (size, token) in self.vocabulary.finder.iter(data.decode("latin-1"), first):
            if end != done:
                continue  # this prefix has its token
            if size <= end:
                left = last[end - size]
                stay = known((left, token))
                if not (stays(left, token) if stay is None else stay):
                    continue
            last.append(token)
            done += 1
            if enough and enough(token):
                return

    def append(self, more: bytes) -> None:
        """Add bytes at the end; earlier entries stay valid."""
        self.data += more
        self._fill(self.data, self.last)
        if len(self.last) < len(self.data):
            raise ValueError(f"the vocabulary has no token for byte {self.data[len(self.last)]}")

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start`` to ``stop``; returns how many entries were made.

        An entry depends on no more bytes and entries before it than the
        longest token has.  Once that many in a row are as before, all later
        ones are.
        """
        data, old = self.data[:start] + new + self.data[stop:], self.last[stop:]
        last, same = self.last[:start], 0

        def as_before(token: int) -> bool:
            nonlocal same
            before = len(last) - start - len(new)
            same = same + 1 if before > 0 and old[before - 1] == token else 0
            return same == self.vocabulary.longest

        self._fill(data, last, as_before)
        made = len(last) - start
        self.data, self.last = data, last + old[made - len(new):] if len(last) < len(data) else last
        return made

    def tokens(self) -> list[int]:
        """The encoding of the whole string."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.bytes[found[-1]])
        return found[::-1]


class Encoder(dict):
    """Encodes whole texts, remembering the token ids of the pieces met first.

    The ids of a piece are kept as the bytes of 32-bit integers: they take
    little memory, and those of a text are joined in one go.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str = BYTE_LEVEL):
        super().__init__()
        self.vocabulary, self.splitter = vocabulary, Splitter(pattern)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode("utf-8")
        whole = self.vocabulary.ids.get(data)
        found = PrefixTable(self.vocabulary, data).tokens() if whole is None else [whole]
        tokens = np.array(found, np.int32).tobytes()
        if len(self) < REMEMBERED:
            self[piece] = tokens
        return tokens

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``, each piece encoded separately."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.splitter.pieces(text))), np.int32)


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, pattern: str) -> Encoder:
    return Encoder(Vocabulary(ranks), pattern)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays) if arrays else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))


def encode(text: Column, ranks: bytes | None = None, pattern: str = BYTE_LEVEL) -> Column:
    """Token ids of a text column; a null text counts as an empty one.

    ``ranks`` holds the contents of a rank file, which go to the executors
    with the task.  Special tokens' names in a text are ordinary text.
    """
    ranks = ranks if ranks is not None else rank_file()

    @F.arrow_udf(ArrayType(IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(ranks, pattern)
        return _lists([encoder.encode(t.as_py() or "") for t in texts])

    return ids(text)


def decode(ids: Column, ranks: bytes | None = None) -> Column:
    """The bytes that a column of token ids stands for; null for null ids."""
    ranks = ranks if ranks is not None else rank_file()

    @F.arrow_udf(BinaryType())
    def data(lists: pa.Array) -> pa.Array:
        table = _encoder(ranks, BYTE_LEVEL).vocabulary.table
        return pa.array([b"".join(table[x.values.to_numpy()].tolist()) if x.is_valid else None
                         for x in lists], pa.binary())

    return data(ids)
