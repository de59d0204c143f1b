"""Token counts per document from flat token files that have no index.

A flat file is nothing but fixed-width token ids, each document closed by an end id.
Files are cut into blocks by their size alone.  Every block is searched for end ids
with one numpy comparison; what a block cannot know, how many documents ended before
it and where its first document began, comes from a prefix scan over the blocks'
short summaries.  The tokens themselves are read once and never shuffled.

Defined results: an end id directly after another closes an empty document of one
token; ids after a file's last end id are a document with ``closed`` false; an empty
file has no documents; no files give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelake.session import checkpoint_root, ship_package

#: Ids of one block; a document may cover many blocks.
BLOCK_IDS = 4 << 20


def find_ends(data: bytes, width: int, end_id: int) -> np.ndarray:
    """Places of the end id among little-endian ids of ``width`` bytes."""
    return np.flatnonzero(np.frombuffer(data, f"<u{width}") == end_id)


def _blocks(spark: SparkSession, paths: list[str], width: int, block_ids: int) -> DataFrame:
    """One row per block: path, file (number of the file), block, first id, number of ids."""
    sizes = []
    for k, path in enumerate(paths):
        store, name = fs.FileSystem.from_uri(path)
        size = store.get_file_info(name).size
        if size % width:
            raise ValueError(f"{path} has {size} bytes, not a multiple of {width}")
        sizes.append((path, k, size // width))
    files = spark.createDataFrame(sizes, "path string, file long, n long").where("n > 0")
    blocks = files.withColumn("block", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / block_ids) - 1)))
    first = F.col("block") * block_ids
    n_blocks = max(1, sum(-(-n // block_ids) for _, _, n in sizes))
    return (blocks.select("path", "file", "block", first.alias("first"), F.least(F.lit(block_ids), F.col("n") - first).alias("n"))
            .repartition(min(n_blocks, 100_000)))


def document_lengths(spark: SparkSession, paths: list[str], end_id: int, width: int = 2, block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per document: path, document (its number in the file), start, n_tokens with the end id, closed."""
    ship_package(spark)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(name) as file:
                    ends = find_ends(file.read_at(row["n"] * width, row["first"] * width), width, end_id) + row["first"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[c]]) for c in ("path", "file", "block", "first", "n")] + [pa.array([ends], pa.list_(pa.int64()))],
                    ["path", "file", "block", "first", "n", "ends"])

    found = _blocks(spark, paths, width, block_ids).mapInArrow(
        search, "path string, file long, block long, first long, n long, ends array<long>")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    found = found.checkpoint()

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file")
    summary = found.select("file", "block", F.size("ends").alias("n_ends"), F.array_max("ends").alias("last"),
                           (F.col("first") + F.col("n")).alias("stop"))
    carried = summary.select(
        "file", "block", F.coalesce(F.sum("n_ends").over(earlier), F.lit(0)).alias("before"),
        (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("begun"),
        (F.coalesce(F.max("last").over(whole), F.lit(-1)) + 1).alias("rest"), F.max("stop").over(whole).alias("size"),
        F.sum("n_ends").over(whole).alias("total"))
    joined = found.join(carried, ["file", "block"])
    starts = F.concat(F.array("begun"), F.transform("ends", lambda x: x + 1))
    closed = (joined.select("path", "before", F.posexplode(F.arrays_zip(F.slice(starts, F.lit(1), F.size("ends")).alias("start"),
                                                                        F.col("ends").alias("end"))).alias("k", "x"))
              .select("path", (F.col("before") + F.col("k")).alias("document"), F.col("x.start").alias("start"),
                      (F.col("x.end") + 1).alias("stop"), F.lit(True).alias("closed")))
    open_ = (joined.where("block = 0 and rest < size")
             .select("path", F.col("total").alias("document"), F.col("rest").alias("start"), F.col("size").alias("stop"), F.lit(False).alias("closed")))
    return closed.unionByName(open_).select("path", "document", "start", (F.col("stop") - F.col("start")).alias("n_tokens"), "closed")
