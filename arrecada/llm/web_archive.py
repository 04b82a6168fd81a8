"""Web pages as WARC archives with an index of their records.

Pages are written as WARC 1.1 records, each compressed on its own, so a single
record can be read from the middle of a file.  Of pages with the same content
one is stored in full; the others are revisit records that name it.  An index
table holds file, offset, length, URL and digest of every record.  Readers
select rows of the index first and then fetch only those records, neighbours
together.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arrecada.llm.frames import stored
from arrecada.llm.ranges import new_file, output_folder, read_ranges

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id {id}, file string, offset long, length long, url string, digest string"
_READ = ("record_type string, payload_bytes long, payload_digest string, refers_to string, "
         "payload binary")
#: Records decompressed together.
RECORDS_AT_ONCE = 200


def _record(page_id: object, url: str | None, payload: bytes | None, size: int, digest: str,
            holder: object, date: str) -> bytes:
    """A compressed response record, or a revisit record when ``holder`` is given."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {size}\r\n\r\n").encode()
    block = http + (payload or b"") if holder is None else http
    fields = {"WARC-Type": "response" if holder is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Date": date,
              "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%"),
              "WARC-Payload-Digest": f"sha1:{digest}"}
    if holder is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{holder}>", "WARC-Profile": _PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines)


def parsed(record: bytes) -> dict[str, object]:
    """Type, payload and references of a compressed record.

    Size and digest are those of the full payload; a response's payload is
    checked against both.
    """
    head, _, rest = zlib.decompress(record, wbits=31).partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    size, digest = int(_fields(http)["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha1:")
    full = warc["WARC-Type"] == "response"
    if full and (len(payload) != size or _base32(_sha1(payload)) != digest):
        raise ValueError(f"the payload of {warc['WARC-Record-ID']} does not fit its digest")
    holder = warc.get("WARC-Refers-To", "").removeprefix("<urn:page:").removesuffix(">")
    return {"record_type": warc["WARC-Type"], "payload_bytes": size, "payload_digest": digest,
            "refers_to": holder or None, "payload": payload if full else None}


def _sha1(payload: bytes) -> bytes:
    return hashlib.sha1(payload).digest()


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def write_archives(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` and return the index.

    ``pages`` has ``page_id``, ``url`` and ``html``; the payload is the html
    in UTF-8, empty when null.  Of equal payloads of at least ``min_bytes``
    bytes the one with the largest page_id is stored, with every row that
    repeats this id; the others refer to it.  Rows without a page_id are
    stored only if no row with the same payload has one.
    """
    spark = pages.sparkSession
    folder = output_folder(spark, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = (pages.select("page_id", "url", payload.alias("payload"))
             .withColumns({"size": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload")}))
    holders = (pages.where(F.col("size") >= min_bytes).groupBy("sha1")
               .agg(F.max("page_id").alias("holder"), F.count("*").alias("pages"))
               .where(F.col("pages") > 1).select("sha1", "holder"))
    # Stored, so that the join below reads two plain tables and can split a digest of many pages.
    marked = pages.join(stored(holders, "archive-holders"), "sha1", "left")
    other = F.when(F.coalesce(F.col("page_id") != F.col("holder"), F.col("holder").isNotNull()), F.col("holder"))
    marked = marked.withColumn("holder", other).select(
        "page_id", "url", F.when(F.col("holder").isNull(), F.col("payload")).alias("payload"), "size",
        F.unhex("sha1").alias("sha1"), "holder")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, offset = None, None, 0
        for batch in batches:
            for at in range(0, len(batch), RECORDS_AT_ONCE):
                rows = []
                for page, url, data, size, sha1, holder in zip(
                        *(c.to_pylist() for c in batch.slice(at, RECORDS_AT_ONCE).columns)):
                    if out is None:
                        path, out = new_file(folder, ".warc.gz")
                    digest = _base32(sha1)
                    record = _record(page, url, data, size, digest, holder, date)
                    out.write(record)
                    rows.append((page, path, offset, len(record), url, digest))
                    offset += len(record)
                columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), fields)]
                yield pa.RecordBatch.from_arrays(columns, fields.names)
        if out is not None:
            out.close()

    kind = pages.schema["page_id"].dataType
    schema = _INDEX.format(id=kind.simpleString())
    fields = to_arrow_schema(spark.createDataFrame([], schema).schema)
    return stored(marked.mapInArrow(write, schema), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` point at, with all columns of the index.

    Adds ``record_type``, ``payload_bytes`` and ``payload_digest`` (of the full
    payload), ``refers_to`` (a page_id as text) and ``payload``, which is null
    for revisits.
    """
    added = index.sparkSession.createDataFrame([], _READ).schema
    fields = to_arrow_schema(added)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), RECORDS_AT_ONCE):
                some = batch.slice(at, RECORDS_AT_ONCE)
                where = (some.column(name).to_pylist() for name in ("file", "offset", "length"))
                rows, records = zip(*((i, parsed(record)) for i, record in read_ranges(*where)))
                columns = [pa.array([r[f.name] for r in records], f.type) for f in fields]
                yield pa.RecordBatch.from_arrays([*some.take(pa.array(rows)).columns, *columns],
                                                 [*some.schema.names, *fields.names])

    return index.mapInArrow(read, StructType([*index.schema, *added]))
