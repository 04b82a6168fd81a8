"""Writing files from tasks and reading byte ranges of them.

Each task writes files of its own under fresh names.  What a file holds is
recorded in the rows that the task returns, so files of a task that failed and
was repeated are never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence

from pyarrow import NativeFile, fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from arrecada.session import fresh_path

#: Ranges that lie this close together are read at once, up to so many bytes.
NEAR, AT_ONCE = 1 << 16, 1 << 24


#: Schemes of addresses that tasks can write to, with what the file library calls them.
SCHEMES = {"file": "file", "hdfs": "hdfs", "viewfs": "viewfs", "s3": "s3", "s3a": "s3", "s3n": "s3",
           "gs": "gs", "gcs": "gs", "abfs": "abfs", "abfss": "abfss"}


def file_address(path: str) -> str:
    """``path`` as the file library takes it; raises for a scheme that it cannot reach."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return path
    if scheme not in SCHEMES:
        raise ValueError(f"files cannot be written to {scheme}: addresses, only to {', '.join(sorted(SCHEMES))}")
    return f"{SCHEMES[scheme]}://" + (re.sub("^/*", "/", rest) if scheme == "file" else rest.removeprefix("//"))


def _located(path: str) -> tuple[fs.FileSystem, str]:
    address = file_address(path)
    return fs.FileSystem.from_uri(address) if "://" in address else (fs.LocalFileSystem(), path)


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder for files that tasks write, known to be within their reach."""
    folder = fresh_path(spark, name)
    file_address(folder)
    return folder


def new_file(folder: str, ending: str) -> tuple[str, NativeFile]:
    """Path and open stream of a new file for the running task."""
    system, where = _located(folder)
    system.create_dir(where, recursive=True)
    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{ending}"
    return f"{folder}/{name}", system.open_output_stream(f"{where}/{name}", compression=None)


def open_file(path: str) -> NativeFile:
    """An open file, to be read at any place."""
    system, where = _located(path)
    return system.open_input_file(where)


def read_ranges(files: Sequence[str], offsets: Sequence[int], lengths: Sequence[int]
                ) -> Iterator[tuple[int, bytes]]:
    """The bytes of each range with its position in the arguments, in file order.

    Ranges are sorted by file and offset, and neighbours are read together.
    """
    order = sorted(range(len(files)), key=lambda i: (files[i], offsets[i]))
    at = 0
    while at < len(order):
        first = order[at]
        start, end, stop = offsets[first], offsets[first] + lengths[first], at + 1
        while (stop < len(order) and files[order[stop]] == files[first]
               and offsets[order[stop]] <= end + NEAR
               and offsets[order[stop]] + lengths[order[stop]] - start <= AT_ONCE):
            end = max(end, offsets[order[stop]] + lengths[order[stop]])
            stop += 1
        with open_file(files[first]) as file:
            data = file.read_at(end - start, start)
        for i in order[at:stop]:
            yield i, data[offsets[i] - start:offsets[i] - start + lengths[i]]
        at = stop
