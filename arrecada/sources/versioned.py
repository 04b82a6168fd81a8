"""Versioned folders: write a new version, then publish it with a commit file.

A table (or a set of tables) lives under a root folder as numbered versions
``v-00000001``, ``v-00000002``, ...  Each write goes to a fresh attempt folder
inside its version; the version is published by creating its ``_COMMITTED``
file, which names the attempt.  It is written under another name and renamed
after every write succeeded; an empty one does not count.  Readers take the highest published version, so they see either
the old or the new contents, never a mix.  Nothing is ever deleted or
renamed: an interrupted attempt is simply never published.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

COMMIT_FILE = "_COMMITTED"
PREFIX = "v-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    fs, hroot, _ = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX) and name[len(PREFIX):].isdigit():
            found.append((int(name[len(PREFIX):]), f"{root.rstrip('/')}/{name}"))
    return sorted(found)


def folders_below(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder."""
    fs, hpath, _ = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def read_text(spark: SparkSession, path: str) -> str | None:
    """The first line of a small text file, or None if there is no such file."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, line: str) -> None:
    """Write a new text file of one line."""
    fs, hpath, _ = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(line.encode("utf-8")))
    finally:
        out.close()


def _read_commit(spark: SparkSession, version_dir: str) -> str | None:
    line = read_text(spark, f"{version_dir}/{COMMIT_FILE}")
    return f"{version_dir}/{line}" if line else None


def new_version(spark: SparkSession, root: str, number: int | None = None) -> str:
    """A fresh attempt folder for version ``number`` (default: above every existing one)."""
    if number is None:
        existing = _versions(spark, root)
        number = existing[-1][0] + 1 if existing else 1
    return f"{root.rstrip('/')}/{PREFIX}{number:08d}/a-{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, attempt: str) -> bool:
    """Publish a fully written attempt; False if its version was already published."""
    version_dir, name = attempt.rstrip("/").rsplit("/", 1)
    fs, _, jvm = _fs(spark, version_dir)
    marker = jvm.org.apache.hadoop.fs.Path(f"{version_dir}/{COMMIT_FILE}")
    if _read_commit(spark, version_dir):
        return False
    written = jvm.org.apache.hadoop.fs.Path(f"{version_dir}/_{name}")
    write_text(spark, f"{version_dir}/_{name}", name)
    if fs.exists(marker):  # left empty by a commit that was cut off
        out = fs.create(marker, True)
        out.write(bytearray(name.encode("utf-8")))
        out.close()
        return True
    return bool(fs.rename(written, marker))


def publish(spark: SparkSession, attempt: str) -> None:
    """``commit`` for callers whose rows would be lost otherwise: raises when it is too late."""
    if not commit(spark, attempt):
        raise RuntimeError(f"another run has published this version first; {attempt} stays unpublished")


def is_published(spark: SparkSession, root: str, number: int) -> bool:
    """Whether version ``number`` under ``root`` is published."""
    return _read_commit(spark, f"{root.rstrip('/')}/{PREFIX}{number:08d}") is not None


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """The attempt folders of all published versions under ``root``, oldest first."""
    attempts = [_read_commit(spark, version_dir) for _, version_dir in _versions(spark, root)]
    return [attempt for attempt in attempts if attempt]


def current_version(spark: SparkSession, root: str) -> str | None:
    """The attempt folder of the highest published version under ``root``, or None."""
    for _, version_dir in reversed(_versions(spark, root)):
        attempt = _read_commit(spark, version_dir)
        if attempt:
            return attempt
    return None
