"""Near-duplicate documents by an exact Jaccard join in metric space.

A document is the set of its word shingles, and 1 - Jaccard is a metric.  The first
pivots are single shingles: a set is nearer to a pivot that it holds than to any other.
It belongs to the region of the first pivot it holds, rare shingles before common ones,
and the triangle inequality bounds how many of the next ones a partner within reach may
have first; the set is copied to those regions too.  Common regions are cut once more into
rings by size, another metric, with copies at the rings' borders.

Regions are then joined recursively.  Each round measures all members against a pivot
document, the most usual one.  Two members that are similar, but not both to the pivot, differ
from it in the same way somewhere, so such differences make the next, smaller regions; small
ones are compared pair by pair.  A group of near copies so costs a few comparisons per member,
not all pairs, whether the copies are similar to each other or not.  Before texts are
compared, counts of shingles per hash cell bound the overlap from above, which rules out
nearly all unrelated pairs.

Equal sets are joined first and compared once.

Defined results: a text without words has an empty set and no links; shorter texts than a
shingle have one of all their words; rows that share an id count as one document; a
null id is in no component; no documents give no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.llm.components import components, linked_sets, saved
from forgelake.llm.words import SPACED_LOWER, Text, map_batches, mix, shingles, slices, small_batches, split_words
from forgelake.session import ship_package

#: Buckets of shingle hashes whose frequencies order the pivots, and buckets in one row of counts.
BUCKETS, PART = 1 << 21, 1 << 16

#: Hash cells of the overlap bound.
CELLS = 64

#: Regions with more members are cut into rings.
RING_MEMBERS = 32

#: Ids that are sent to all tasks to pick out texts, at most; more are joined by a shuffle.
SENT_IDS = 1_000_000


def _sets(text: Text, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, ascending within the row, and the rows' bounds.  Rows are at most 256."""
    h, row = shingles(split_words(text, SPACED_LOWER), n)
    keys = np.sort((row.astype(np.uint64) << np.uint64(56)) | (h >> np.uint64(8)))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    return keys & np.uint64((1 << 56) - 1), np.searchsorted(keys >> np.uint64(56), np.arange(len(text) + 1, dtype=np.uint64))


def _small_slices(column: pa.Array):
    for first, end, text in slices(column):
        for k in range(0, end - first, 256):
            offsets = text.offsets[k : k + 257]
            yield Text(text.data[offsets[0] : offsets[-1]], offsets - offsets[0])


def shingle_ranks(documents: DataFrame, n: int) -> np.ndarray:
    """How often the shingles of each bucket occur, as a logarithm in steps of an eighth.

    A table of fixed size, whatever the documents: it only orders the pivots, so shingles that
    share a bucket cost time, not links.
    """
    ship_package(documents.sparkSession)

    def rows(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array([x.astype("<u4").tobytes() for x in parts.values()], pa.binary())], ["part", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.uint32)
        for batch in batches:
            for text in _small_slices(batch.column(0)):
                np.add.at(total, _bucket(_sets(text, n)[0]), 1)
        if total.any():
            yield rows({k: total[k * PART : (k + 1) * PART] for k in range(BUCKETS // PART)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), "<u4").astype(np.int64)
        yield rows(total)

    schema, found = "part int, counts binary", np.zeros(BUCKETS)
    for part, counts in documents.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        found[part * PART : (part + 1) * PART] = np.frombuffer(counts, "<u4")
    return np.minimum(8 * np.log2(found + 1), 255).astype(np.uint8)


def _bucket(keys: np.ndarray) -> np.ndarray:
    """The bucket of each shingle, from the highest of its 56 bits."""
    return (keys >> np.uint64(56 - (BUCKETS.bit_length() - 1))).astype(np.int64)


def describe_sets(documents: DataFrame, n: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """Per document: number of shingles, a fingerprint of the set, its counts per hash cell, its first pivots,
    and how usual it is, the mean rank of its shingles."""
    sent = documents.sparkSession.sparkContext.broadcast(ranks)

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, prints, cells, pivots, usual = [], [], [], [], []
        for text in _small_slices(batch.column(1)):
            keys, bounds = _sets(text, n)
            size = np.diff(bounds)
            row = np.repeat(np.arange(len(size)), size)
            sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(keys), dtype=np.uint64)))
            prints.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
            cell = np.bincount(row * CELLS + (keys & np.uint64(CELLS - 1)).astype(np.int64), minlength=len(size) * CELLS)
            cells += cell.reshape(-1, CELLS).tolist()
            ranks = sent.value[_bucket(keys)]
            usual.append(np.bincount(row, ranks, len(size)) / np.maximum(size, 1))
            order = np.lexsort((keys, ranks, row))
            reach = np.where(size > 0, size * (100 - percent) // 100 + 1, 0)
            at = np.repeat(bounds[:-1] - (np.cumsum(reach) - reach), reach) + np.arange(int(reach.sum()))
            pivots.append(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(reach))), pa.int32()), pa.array(keys[order][at].view(np.int64))))
            sizes.append(size)
        whole = lambda parts, kind=pa.int64(): pa.array(np.concatenate(parts) if parts else [], kind)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), whole(sizes), whole(prints), pa.array(cells, pa.list_(pa.int32())),
             pa.concat_arrays(pivots) if pivots else pa.array([], pa.list_(pa.int64())), whole(usual, pa.float64())],
            ["doc_id", "n_shingles", "print", "cells", "pivots", "usual"])

    return map_batches(documents.select("doc_id", "text"), describe,
                       "doc_id long, n_shingles long, print long, cells array<int>, pivots array<long>, usual double")


def regions(sets: DataFrame, percent: int) -> DataFrame:
    """Members of all regions with two or more: region, doc, n, usual, short.

    Shingles before the first one that two sets share are in one set only, so there are few; a set
    is ``short`` in a region if it has at most half as many before it as a similar pair may.
    """
    members = sets.select(F.posexplode("pivots").alias("at", "region"), F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "usual")
    members = members.withColumn("short", 2 * percent * F.col("at") <= (100 - percent) * F.col("n")).drop("at")
    sizes = members.groupBy("region").agg(F.count("*").alias("held")).where("held > 1")
    ring = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / percent) * (1 - 1e-9))
    shared = members.join(sizes, "region")
    wide = shared.where(F.col("held") > RING_MEMBERS).withColumn("ring", F.explode(F.array(ring, ring + 1)))
    return shared.where(F.col("held") <= RING_MEMBERS).select("region", "doc", "n", "usual", "short").unionByName(
        wide.select(F.xxhash64("region", "ring").alias("region"), "doc", "n", "usual", "short"))


def with_texts(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` with their texts, ``text_a`` and ``text_b``; ``pairs`` is a stored table."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = documents.select("doc_id", "text").join(F.broadcast(ids) if pairs.count() * 2 <= SENT_IDS else ids, "doc_id", "left_semi")
    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))


def _two_sets(a: pa.Array, b: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    (text,) = (t for _, _, t in slices(pa.concat_arrays([a, b]), 1 << 40))
    keys, bounds = _sets(text, n)
    return keys[: bounds[1]], keys[bounds[1] :]


def edit_regions(members: DataFrame, documents: DataFrame, n: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """Regions of members with a difference from their pivot in common; ``members`` has doc, pivot, n, usual.

    Two sets whose differences from the pivot are together no more than a similar pair's are both similar to it.
    Others that are similar share a difference.  Rare ones come first: shingles that the pivot lacks, by their
    frequency, then missing ones, the most frequent first.  As before, only few can precede the first shared one.
    """
    sent = documents.sparkSession.sparkContext.broadcast(ranks)
    members = saved(members.withColumnsRenamed({"doc": "a", "pivot": "b"}))

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, regions, short = [], [], []
        for k in range(batch.num_rows):
            own, pivot = _two_sets(batch.column(4)[k : k + 1], batch.column(5)[k : k + 1], n)
            more, less = np.setdiff1d(own, pivot, True), np.setdiff1d(pivot, own, True)
            more = more[np.lexsort((more, sent.value[_bucket(more)]))]
            less = less[np.lexsort((less, -sent.value[_bucket(less)].astype(np.int64)))]
            found = np.concatenate((more, ~less))
            at = np.arange(len(found))
            held = percent * at <= (100 - percent) * len(own)
            if len(found) * (100 + percent) <= (100 - percent) * (len(own) + len(pivot)):  # its partners aren't similar to the pivot
                held &= 2 * (100 + percent) * at < (100 + percent) * len(found) + (100 - percent) * (len(own) - len(pivot))
            salt = mix(np.array([batch.column(1)[k].as_py()], np.int64).view(np.uint64))
            regions.append(mix(found[held] ^ salt).view(np.int64))
            short.append(2 * percent * at[held] <= (100 - percent) * len(own))
            rows.append(np.full(int(held.sum()), k))
        whole = lambda parts, kind: np.concatenate([*parts, np.zeros(0, kind)]).astype(kind)
        at = pa.array(whole(rows, np.int64))
        return pa.RecordBatch.from_arrays([pa.array(whole(regions, np.int64)), *[batch.column(c).take(at) for c in (0, 2, 3)], pa.array(whole(short, bool))],
                                          ["region", "doc", "n", "usual", "short"])

    return map_batches(with_texts(members, documents).select("a", "b", "n", "usual", "text_a", "text_b"), compare,
                       "region long, doc long, n long, usual double, short boolean")


def similar_pairs(pairs: DataFrame, sets: DataFrame, documents: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose Jaccard similarity is ``percent`` or more."""
    about = lambda c: sets.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("cells").alias(f"cells_{c}"))
    overlap = F.aggregate(F.zip_with("cells_a", "cells_b", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda s, x: s + x)
    possible = saved(pairs.join(about("a"), "a").join(about("b"), "b")
                     .where((100 + percent) * overlap >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b").distinct())

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        same = []
        for k in range(batch.num_rows):
            one, other = _two_sets(batch.column(2)[k : k + 1], batch.column(3)[k : k + 1], n)
            common = len(np.intersect1d(one, other, assume_unique=True))
            same.append(100 * common >= percent * (len(one) + len(other) - common))
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(same, pa.bool_()))

    return map_batches(with_texts(possible, documents).select("a", "b", "text_a", "text_b"), compare, "a long, b long")


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Columns doc_id, n_shingles and component_id, the smallest id that links of similar sets reach."""
    with small_batches(documents.sparkSession):
        ranks = shingle_ranks(documents, n)
        sets = saved(describe_sets(documents, n, percent, ranks))
        full = sets.where("doc_id is not null and n_shingles > 0")
        equal = full.groupBy("n_shingles", "print").agg(F.min("doc_id").alias("doc_id"))
        chosen = saved(full.join(equal, ["n_shingles", "print", "doc_id"]).dropDuplicates(["n_shingles", "print", "doc_id"]))
        members = saved(regions(chosen, percent))
        links = linked_sets(members, lambda pairs: similar_pairs(pairs, chosen, documents, n, percent),
                            lambda wide: edit_regions(wide, documents, n, percent, ranks), percent, RING_MEMBERS)
    first = full.join(equal.withColumnRenamed("doc_id", "first"), ["n_shingles", "print"]).select("doc_id", "n_shingles", "print", "first")
    repeated = first.groupBy("doc_id").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a < b").select("a", "b")
    found = components(links.unionByName(repeated)).select(F.col("id").alias("first"), "component")
    reached = first.distinct().join(found, "first", "left").select(
        "doc_id", "n_shingles", "print", F.coalesce("component", "first").alias("component"))
    return (sets.select("doc_id", "n_shingles", "print").join(reached, ["doc_id", "n_shingles", "print"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def one_of_each(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each component the one with the smallest id stays."""
    found = near_duplicates(documents, n, percent)
    extra = saved(found.where("component_id <> doc_id").select("doc_id").distinct())
    return documents.join(extra, "doc_id", "left_anti").select(*[f"`{c}`" for c in documents.columns])


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(documents, n=3, percent=90)
