"""Readers for the raw zone in both layouts.

- The collector's layout: ``<root>/<kind>/YYYY/MM/DD/data.json`` (and
  ``<kind>/None/data.json`` for documents without a date), one JSON document per
  line.  Files are found recursively with a ``*json`` name filter; each line
  keeps its file's path relative to the root and the file's modification time
  as ``written_at``, giving the ``(path, written_at, doc)`` line frame the loads
  take.
- The partitioned layout written by ``forgelake.sinks.raw_zone``:
  ``year=/month=/day=`` folders of text files, read back as ``(day, doc)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.schemas import LINES
from forgelake.sinks.files import path_exists


def _below_root(file: Column, kinds: Sequence[str]) -> Column:
    """The path from the kind's folder on; the last such folder, as the root may hold the name, too."""
    return F.regexp_extract(file, rf".*/((?:{'|'.join(kinds)})/(?:[^/]+/)*[^/]+)$", 1)


def _lines(files: DataFrame, kinds: Sequence[str]) -> DataFrame:
    return files.select(_below_root(F.col("_metadata.file_path"), kinds).alias("path"),
                        F.col("_metadata.file_modification_time").alias("written_at"), F.col("value").alias("doc"))


def read_collector_zone(spark: SparkSession, root: str, kind_folder: str) -> DataFrame:
    """Lines of ``<root>/<kind_folder>/**/*json`` as ``(path, written_at, doc)``."""
    return _lines(spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*json").option("lineSep", "\n")
                  .text(f"{root.rstrip('/')}/{kind_folder}"), [kind_folder])


def collector_files(spark: SparkSession, root: str, kinds: Sequence[str]) -> DataFrame:
    """The files of some kinds without their content: ``path`` below the root, ``length`` and ``modified``."""
    folders = [f"{root.rstrip('/')}/{kind}" for kind in kinds]
    present = [f for f in folders if path_exists(spark, f)]
    if not present:
        return spark.createDataFrame([], "path string, length long, modified timestamp")
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*json").load(present)
            .select(_below_root(F.col("path"), kinds).alias("path"), "length", F.col("modificationTime").alias("modified")))


def read_collector_files(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Lines of the given files below ``root`` as ``(path, written_at, doc)``."""
    if not paths:
        return spark.createDataFrame([], LINES)
    kinds = sorted({p.split("/")[0] for p in paths})
    return _lines(spark.read.option("lineSep", "\n").text([f"{root.rstrip('/')}/{p}" for p in paths]), kinds)


def read_daily_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned folder back as ``(day date, doc string)``."""
    df = spark.read.text(path)
    if "year" not in df.columns:  # no document was written, so there is no day folder to take the columns from
        return spark.createDataFrame([], "day date, doc string")
    day = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    return df.select(F.when(F.col("year").isNotNull(), day).alias("day"), F.col("value").alias("doc"))
