"""Loading a directory of JSON-lines files, as the collector leaves it, into the warehouse.

The warehouse keeps an index of the files that it loaded, with their size and time of change.
A load lists the directory and reads only files that are new or have changed since; the
insert-if-absent rules of the keyed tables drop whatever a changed file already gave.
The index grows by a file's row once its lines are published, so after a crash the same
files are read again, which adds nothing twice.

The collector has added an open copy of each closed issue to its files.  Such a copy can't
be told from a revision fetched while the issue was new, so every open revision as old as its
issue gives way to a closed one with the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.plans.warehouse import load_batch
from forgelake.sinks.files import path_exists
from forgelake.sinks.warehouse import Warehouse
from forgelake.sources.raw_zone import collector_files, read_collector_files

#: Columns of the index of loaded files.
LOADED_FILES = "path string, length long, modified timestamp"


def loaded_files(wh: Warehouse) -> DataFrame:
    """Files loaded so far, once for each state in which they were read: path, length, modified."""
    index = f"{wh.root}/_files"
    return wh.spark.read.schema(LOADED_FILES).parquet(index) if path_exists(wh.spark, index) else wh.spark.createDataFrame([], LOADED_FILES)


def pending_files(wh: Warehouse, root: str) -> DataFrame:
    """Commit and issue files below ``root`` that are new or changed since they were loaded."""
    found = collector_files(wh.spark, root, ["commits", "issues"])
    return found.join(loaded_files(wh), ["path", "length", "modified"], "left_anti")


def load_directory(wh: Warehouse, root: str) -> DataFrame:
    """Load new and changed files of ``root`` and return counts per target, as ``load_batch`` does.

    The names of pending files pass through the Spark driver, which plans the scan of them:
    a few per run, one for each day of history on the first load.
    """
    pending = pending_files(wh, root).collect()
    names = {kind: sorted(f.path for f in pending if f.path.startswith(f"{kind}/")) for kind in ("commits", "issues")}
    lines = {kind: read_collector_files(wh.spark, root, paths) for kind, paths in names.items()}
    counts = load_batch(wh, lines["commits"], lines["issues"], copies_included=True)
    if pending:
        wh.spark.createDataFrame(pending, LOADED_FILES).coalesce(1).write.mode("append").parquet(f"{wh.root}/_files")
    read = F.when(F.col("target") == "issues", len(names["issues"])).otherwise(len(names["commits"])).cast("long")
    return counts.withColumn("files_read", read)  # an empty file has no line to count it by


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse at ``root``, with any missing table created."""
    wh = Warehouse(spark, root)
    wh.ensure()
    return wh
