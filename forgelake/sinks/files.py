"""File-system steps around Spark writes: publish a finished copy in one rename.

A destination is replaced only after its new copy is complete.  The new copy is
written next to the destination; the previous copy is renamed aside (it is kept,
never deleted, so an operator can roll back) and the new one renamed into place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrameWriter, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not rename {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging copies only)."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (markers and progress notes) via Hadoop FS."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def replace_on_success(spark: SparkSession, writer: DataFrameWriter, destination: str,
                       fmt: str) -> str | None:
    """Write ``writer`` to ``destination`` and swap it in only when the write succeeded.

    Returns the path the previous copy was moved to, or ``None`` when there was none.
    A failed write leaves the destination untouched (the staging copy is ours to drop).
    """
    destination = destination.rstrip("/")
    token = uuid.uuid4().hex[:12]
    parent, _, leaf = destination.rpartition("/")
    staging = f"{parent}/.{leaf}.staging-{token}"
    try:
        writer.format(fmt).mode("errorifexists").save(staging)
    except Exception:
        if path_exists(spark, staging):
            remove_own(spark, staging)
        raise
    return swap_in(spark, staging, destination)


def swap_in(spark: SparkSession, complete: str, destination: str) -> str | None:
    """Rename a finished copy into ``destination``; the previous copy is set aside, not deleted."""
    destination = destination.rstrip("/")
    parent, _, leaf = destination.rpartition("/")
    previous = None
    if path_exists(spark, destination):
        previous = f"{parent}/.{leaf}.previous-{uuid.uuid4().hex[:12]}"
        rename(spark, destination, previous)
    try:
        rename(spark, complete, destination)
    except Exception:
        if previous is not None:
            rename(spark, previous, destination)
        raise
    return previous
