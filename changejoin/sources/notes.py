"""Small files beside a table that say which of its parts are complete.

Table folders are large and take a while to write; a note is written in one
step, after them. A reader that goes by notes alone never sees a folder that a
crash left half-written, whatever markers the file system's committer leaves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsc.hadoopConfiguration())


def put_note(spark: SparkSession, folder: str, name: str, text: str = "") -> None:
    """Write a note, which then appears whole; one that is there already stays as it is."""
    at, files = _open(spark, f"{folder}/{name}")
    draft, _ = _open(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    if files.exists(at):
        return
    out = files.create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    files.mkdirs(at.getParent())
    if not files.rename(draft, at) and not files.exists(at):
        raise OSError(f"could not write {folder}/{name}")


def notes(spark: SparkSession, folder: str) -> list[str]:
    """Names of the notes in a folder, in order; none if there is no such folder."""
    pattern, files = _open(spark, f"{folder}/*")
    return sorted(name for f in files.globStatus(pattern) or [] if not (name := f.getPath().getName()).startswith("."))


def read_note(spark: SparkSession, folder: str, name: str) -> str:
    at, files = _open(spark, f"{folder}/{name}")
    source = files.open(at)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()
