"""Token ids in binary record files with an offset index.

Each document's ids are one record, lowest byte first: 2 bytes an id when the
vocabulary has no more than 65,536 tokens, else 4.  A record
is framed as in TFRecord files: its length in 8 bytes, a masked CRC-32C of
those, the ids, and a masked CRC-32C of the ids.  Documents are in ascending
order of their ids across the files.  A table beside the files says where each
record lies and how many tokens come before it, so readers can fetch records
in any order.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from arrecada.llm.frames import stored
from arrecada.llm.ranges import new_file, output_folder, read_ranges
from arrecada.llm.text_pieces import WORD_LEVEL, Splitter, is_plain
from arrecada.operators.numbering import exclusive_prefix_sum

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: Pieces whose ids a worker remembers before it starts anew.
REMEMBERED = 400_000
#: Longer pieces are rare, and are not remembered.
LONGEST_REMEMBERED = 64
#: Texts encoded and written together, and new pieces encoded together.
TEXTS_AT_ONCE = 500
PIECES_AT_ONCE = 200
ID = np.dtype("<u4")
_ALL = np.uint32(0xFFFFFFFF)
#: Bytes of a frame besides its record.
FRAME = 16


def tokenizer_file(path: str | None = None) -> str:
    """The contents of a tokenizer file, by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts as a lower-case tokenizer with word ends does.

    The tokenizer encodes every piece of a text separately, so it is asked
    once for each new piece.  Texts with unusual characters, which it might
    normalise, go to it whole.
    """

    def __init__(self, file: str):
        self.tokenizer, self.of_pieces = Tokenizer.from_str(file), Tokenizer.from_str(file)
        self.tokenizer.encode_special_tokens = self.of_pieces.encode_special_tokens = True
        # Pieces are in lower case and cut already.
        self.of_pieces.normalizer = normalizers.Sequence([])
        self.of_pieces.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.CharDelimiterSplit(" "),
             pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.splitter, self.known = Splitter(WORD_LEVEL), {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

        self.id = np.dtype("<u2") if len(self.ends_word) <= 1 << 16 else ID

    def _new(self, pieces: list[str]) -> dict[str, bytes]:
        lines = [" ".join(pieces[i:i + PIECES_AT_ONCE]) for i in range(0, len(pieces), PIECES_AT_ONCE)]
        encoded = self.of_pieces.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), self.id)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return {piece: ids[start:end].tobytes()
                for piece, start, end in zip(pieces, [0, *ends][:len(ends)], ends, strict=True)}

    def _whole(self, text: str) -> bytes:
        encoded = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded[0].ids, self.id).tobytes()

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text as bytes."""
        cut = [self.splitter.pieces(t.lower()) if is_plain(t) else t for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}  # the frequent pieces are soon back
        new = self._new(list(set().union(*(c for c in cut if isinstance(c, list))) - self.known.keys()))
        self.known |= new
        of = self.known.__getitem__
        encoded = [b"".join(map(of, c)) if isinstance(c, list) else self._whole(c) for c in cut]
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del self.known[piece]
        return encoded


@lru_cache(maxsize=1)
def _encoder(file: str) -> WordEncoder:
    return WordEncoder(file)


@lru_cache(maxsize=64)
def _zero_bytes(power: int) -> np.ndarray:
    """What 2**power zero bytes do to a CRC-32C: for each of its 4 bytes, a table by value."""
    if power:
        half = _zero_bytes(power - 1)
        return _advanced(half, half)
    values = np.arange(256, dtype=np.uint32)
    low = values.copy()
    for _ in range(8):
        low = (low >> 1) ^ np.where(low & 1, np.uint32(0x82F63B78), np.uint32(0))
    return np.stack([low, values, values << 8, values << 16]).astype(np.uint32)


def _advanced(crc: np.ndarray, tables: np.ndarray) -> np.ndarray:
    return (tables[0][crc & 255] ^ tables[1][(crc >> 8) & 255]
            ^ tables[2][(crc >> 16) & 255] ^ tables[3][crc >> 24])


def masked_checksums(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of consecutive runs of 2- or 4-byte words, ``sizes`` (at least 1) words each.

    The checksum of two halves follows from the checksums of both, so
    neighbours are combined again and again, in all runs at once.  A zero
    before a run of odd size changes nothing.
    """
    values, sizes = words.astype(np.uint32), np.asarray(sizes, np.int64)
    power = words.itemsize // 2
    starts = np.cumsum(sizes) - sizes
    values[starts] ^= _ALL
    values = _advanced(values, _zero_bytes(power))
    while len(sizes) and sizes.max() > 1:
        odd = sizes % 2
        values = np.insert(values, starts[odd == 1], 0)
        sizes = (sizes + odd) // 2
        starts = np.cumsum(sizes) - sizes
        values = _advanced(values[0::2], _zero_bytes(power)) ^ values[1::2]
        power += 1
    crc = values ^ _ALL
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)


def framed(records: list[bytes], word: np.dtype = ID) -> list[bytes]:
    """Each record, made of whole ``word``s, with its length and checksums."""
    if not records:
        return []
    lengths = np.array([len(r) for r in records], "<u8")
    of_lengths = masked_checksums(lengths.view(ID), np.full(len(records), 2))
    of_records = masked_checksums(np.frombuffer(b"".join(records), word), lengths // word.itemsize)
    return [b"".join(parts) for parts in zip(
        map(bytes, lengths.view("V8")), map(bytes, of_lengths.astype(ID).view("V4")), records,
        map(bytes, of_records.astype(ID).view("V4")))]


def unframed(frames: list[bytes], word: np.dtype = ID) -> list[bytes]:
    """The records in ``frames``; raises ``ValueError`` when one does not fit its checksums."""
    records = [frame[12:-4] for frame in frames]
    if framed(records, word) != frames:
        raise ValueError("a record does not fit its length or checksums")
    return records


_INDEX = "id {id}, part long, file string, offset long, length long, start_in_part long, n_tokens long"


def write_records(docs: DataFrame, file: str | None = None, id_column: str = "doc_id",
                  text_column: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode every text, write the record files, and return their index.

    The index has a row per document: ``id``, ``file``, ``offset``, ``length``
    (of the whole frame), ``start`` (tokens of all documents before it) and
    ``n_tokens``.  Every document ends with ``end_id``, so null and empty
    texts have one token.  Rows that repeat an id are written one after the
    other; rows without an id come first.
    """
    spark = docs.sparkSession
    folder, tokenizer = output_folder(spark, "token-records"), file if file is not None else tokenizer_file()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        path, out, offset, start = None, None, 0, 0
        end = np.array([end_id], encoder.id).tobytes()
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                records = [ids + end for ids in encoder.encode(t.as_py() or "" for t in some.column(1))]
                frames = framed(records, encoder.id)
                if out is None:
                    path, out = new_file(folder, ".records")
                out.write(b"".join(frames))
                lengths, tokens = np.array([*map(len, frames)]), np.array([len(r) // encoder.id.itemsize for r in records])
                n = len(some)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(np.full(n, part)), pa.array([path] * n),
                     pa.array(offset + np.cumsum(lengths) - lengths), pa.array(lengths),
                     pa.array(start + np.cumsum(tokens) - tokens), pa.array(tokens)],
                    ["id", "part", "file", "offset", "length", "start_in_part", "n_tokens"])
                offset, start = offset + int(lengths.sum()), start + int(tokens.sum())
        if out is not None:
            out.close()

    kind = docs.select(F.col(id_column)).schema[0].dataType.simpleString()
    ordered = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    index = stored(ordered.mapInArrow(write, _INDEX.format(id=kind)), "token-index")
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = exclusive_prefix_sum(parts, "part", "tokens", "before").select("part", "before")
    return index.join(before, "part").select(
        "id", "file", "offset", "length", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens")


def read_records(index: DataFrame) -> DataFrame:
    """The rows of ``index`` with ``ids``: each record's ids as 4-byte numbers, lowest byte first.

    Raises ``ValueError`` when a record does not fit its checksums.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                where = (some.column(name).to_pylist() for name in ("file", "offset", "length"))
                rows, frames = zip(*read_ranges(*where))
                some = some.take(pa.array(rows))
                word = np.dtype(f"<u{(some['length'][0].as_py() - FRAME) // some['n_tokens'][0].as_py()}")
                ids = [np.frombuffer(r, word).astype(ID).tobytes() for r in unframed(list(frames), word)]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(ids, pa.binary())],
                                                 [*some.schema.names, "ids"])

    return index.mapInArrow(read, StructType([*index.schema, StructField("ids", BinaryType())]))
