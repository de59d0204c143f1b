"""Benchmark decontamination with suffix arrays.

Documents are read in shards of a bounded number of words.  A shard's suffix array
orders the suffixes of its texts by word; every suffix of every benchmark item is
then searched in it by bisection.  The neighbours of the place found give the
longest verbatim match, and the run of suffixes that begin with an item's window
gives all places where the window occurs.  Words that no item uses end a suffix,
since no match can reach over them.

The benchmark is read in blocks of a bounded number of words; each block is sent to
all tasks and searched in all documents.  Nothing is shuffled.

Defined results: a null or blank document is clean; an item without words matches
nothing; items that share an id count as one; a null item id reads as empty text;
repeated documents are judged alike; an empty benchmark leaves all clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from forgelake.llm.words import ALNUM_LOWER, append_column, slices, split_words, unused_name

#: Words of a verbatim match that count as contamination.
WINDOW = 10

#: Text bytes of one suffix array, about 600,000 words; a longer document has one of its own.
SHARD_BYTES = 4 << 20

#: Benchmark words that are sent to the tasks at once.
BLOCK_WORDS = 2_000_000

MATCH = StructType([
    StructField("n_words", LongType(), False),
    StructField("hits", ArrayType(StructType([StructField("start", LongType(), False), StructField("end", LongType(), False)]), False), False),
    StructField("items", ArrayType(StringType(), False), False),
    StructField("longest", LongType(), False),
    StructField("longest_at", LongType()),
    StructField("longest_item", StringType()),
])


@dataclass
class Items:
    """A block of benchmark items as word numbers from 1, each item followed by a 0."""

    vocabulary: np.ndarray  # hashes in ascending order; word k has hash vocabulary[k - 1]
    words: np.ndarray
    left: np.ndarray  # words from here to the end of the item
    item: np.ndarray  # the item of each position
    window: np.ndarray  # length of the window that starts here, 0 for none
    names: list[str]


def index_items(names: list[str], texts: list[str | None], window: int = WINDOW) -> Items:
    order = sorted({(n or "", t or "") for n, t in zip(names, texts)})
    known = sorted({n for n, _ in order})
    number = {n: k for k, n in enumerate(known)}
    hashes, counts = [], []
    for _, _, text in slices(pa.array([t for _, t in order], pa.large_string())):
        words = split_words(text, ALNUM_LOWER)
        hashes.append(words.hashes)
        counts.append(words.counts())
    h = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    n = np.concatenate(counts) if counts else np.zeros(0, np.int64)
    vocabulary, ids = np.unique(h, return_inverse=True)
    ends = np.cumsum(n + 1)
    words = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64)
    row = np.repeat(np.arange(len(n)), n)
    words[np.arange(len(h)) + row] = ids + 1
    of = np.repeat(np.arange(len(n)), n + 1)
    left = ends[of] - 1 - np.arange(len(words)) if len(n) else words
    first = left == n[of]
    length = np.where(left >= window, window, np.where(first & (n[of] > 0), left, 0))
    item = np.array([number[x] for x, _ in order], np.int64)
    return Items(vocabulary, words, left, item[of] if len(n) else words, length, known)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes that begin with a word (not 0), ordered by their first ``depth`` words.

    A 0 ends a suffix.  Each step doubles or more the number of words compared.
    """
    places = np.flatnonzero(words)
    if not len(places):
        return places
    rank, done = words.astype(np.uint64), 1
    while True:
        top = int(rank.max())
        bits = max(top.bit_length(), 1)
        joined = min(64 // bits, 8)
        key = rank[places].copy()
        for k in range(1, joined):
            at = places + k * done
            key = (key << np.uint64(bits)) | np.where(at < len(rank), rank[np.minimum(at, len(rank) - 1)], 0).astype(np.uint64)
        order = np.argsort(key)
        ranked = key[order]
        new = np.concatenate(([1], (ranked[1:] != ranked[:-1]).astype(np.int64))).cumsum()
        done *= joined
        if done >= depth or new[-1] == len(places):
            return places[order]
        rank = np.zeros(len(words), np.uint64)
        rank[places[order]] = new


def _common(text: np.ndarray, at: np.ndarray, items: np.ndarray, query: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Equal words at the start of text suffixes and item suffixes, up to ``most``."""
    length = np.zeros(len(query), np.int64)
    open_ = np.flatnonzero((at < len(text)) & (most > 0))
    while len(open_):
        k = length[open_]
        place = np.minimum(at[open_] + k, len(text) - 1)
        same = (k < most[open_]) & (at[open_] + k < len(text)) & (text[place] == items[query[open_] + np.minimum(k, most[open_] - 1)])
        open_ = open_[same]
        length[open_] += 1
    return length


def _bisect(text: np.ndarray, array: np.ndarray, items: np.ndarray, query: np.ndarray, most: np.ndarray, after: bool) -> np.ndarray:
    """Where item suffixes, cut to ``most`` words, belong in the suffix array: before or after equal ones."""
    low, high = np.zeros(len(query), np.int64), np.full(len(query), len(array))
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            return low
        middle = (low[open_] + high[open_]) // 2
        at, q, m = array[middle], query[open_], most[open_]
        same = _common(text, at, items, q, m)
        place = at + same
        here = np.where(place < len(text), text[np.minimum(place, len(text) - 1)], 0)
        goes_right = np.where(same == m, after, here < items[q + np.minimum(same, m - 1)])
        low[open_] = np.where(goes_right, middle + 1, low[open_])
        high[open_] = np.where(goes_right, high[open_], middle)


def search_shard(counts: np.ndarray, hashes: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Search all item suffixes in the words of some documents.

    Returns a flag per word (inside a window's occurrence), and a row for each document and
    item that share a window: document, item, length of their longest match, its first word.
    """
    n, rows = len(hashes), np.repeat(np.arange(len(counts)), counts)
    none = np.zeros(n, bool), np.zeros((0, 4), np.int64)
    if not n or not len(items.vocabulary):
        return none
    near = np.minimum(np.searchsorted(items.vocabulary, hashes), len(items.vocabulary) - 1)
    text = np.zeros(n + len(counts), np.int64)
    text[np.arange(n) + rows] = np.where(items.vocabulary[near] == hashes, near + 1, 0)
    doc_of = np.repeat(np.arange(len(counts)), counts + 1)
    array = suffix_array(text, int(items.left.max()))
    query = np.flatnonzero(items.left)
    if not len(array):
        return none
    most = items.left[query]
    at = _bisect(text, array, items.words, query, most, False)
    before, here = array[np.maximum(at - 1, 0)], array[np.minimum(at, len(array) - 1)]
    left, right = (_common(text, x, items.words, query, most) for x in (before, here))
    longest = np.maximum(*(_common(text, x, items.words, query, most) for x in (before, here)))

    found = query[(items.window[query] > 0) & (longest >= items.window[query])]
    low, high = (_bisect(text, array, items.words, found, items.window[found], after) for after in (False, True))
    marks = np.zeros(len(text) + 1, np.int64)
    matches = [np.zeros((0, 4), np.int64)]
    for lo, hi in _runs(high - low, 1 << 20):
        width = high[lo:hi] - low[lo:hi]
        first = np.repeat(low[lo:hi] - (np.cumsum(width) - width), width)
        place, own = array[first + np.arange(len(first))], np.repeat(found[lo:hi], width)
        np.add.at(marks, place, 1)
        np.add.at(marks, place + items.window[own], -1)
        length = _common(text, place, items.words, own, items.left[own])
        part = np.stack((doc_of[place], items.item[own], length, place), 1)
        matches.append(_longest(part))
    inside = np.cumsum(marks[:-1]) > 0
    best = _longest(np.concatenate(matches))
    starts = np.cumsum(counts + 1) - (counts + 1)
    best[:, 3] -= starts[best[:, 0]]
    return inside[np.arange(n) + rows], best


def _runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut a list into runs whose sizes sum to ``most`` at most, or one larger element."""
    total, first = np.concatenate(([0], np.cumsum(sizes))), 0
    while first < len(sizes):
        end = max(first + 1, int(np.searchsorted(total, total[first] + most, "right")) - 1)
        yield first, end
        first = end


def _longest(matches: np.ndarray) -> np.ndarray:
    """The longest, then first, match of each document and item."""
    ranked = matches[np.lexsort((matches[:, 3], -matches[:, 2], matches[:, 1], matches[:, 0]))]
    new = np.ones(len(ranked), bool)
    new[1:] = (ranked[1:, :2] != ranked[:-1, :2]).any(axis=1)
    return ranked[new]


def _matches(column: pa.Array, items: Items) -> pa.Array:
    """One ``MATCH`` per text."""
    out: list[dict] = []
    for _, _, shard in slices(column, SHARD_BYTES):
        shard_text = pa.LargeStringArray.from_buffers(len(shard), pa.py_buffer(shard.offsets), pa.py_buffer(shard.data))
        parts = [split_words(text, ALNUM_LOWER) for _, _, text in slices(shard_text)]
        counts, hashes = np.concatenate([p.counts() for p in parts]), np.concatenate([p.hashes for p in parts])
        flags, found = search_shard(counts, hashes, items)
        first = np.cumsum(counts) - counts
        bounds = np.searchsorted(found[:, 0], np.arange(len(counts) + 1))
        for doc, n in enumerate(counts.tolist()):
            row = {"n_words": n, "hits": [], "items": [], "longest": 0, "longest_at": None, "longest_item": None}
            own = found[bounds[doc] : bounds[doc + 1]]
            if len(own):
                edges = np.flatnonzero(np.diff(np.concatenate(([0], flags[first[doc] : first[doc] + n], [0])).astype(np.int8)))
                _, item, length, at = own[np.argmax(own[:, 2])].tolist()
                row |= {"hits": [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()],
                        "items": [items.names[i] for i in own[:, 1]],
                        "longest": length, "longest_at": at, "longest_item": items.names[item]}
            out.append(row)
    kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                      ("items", pa.list_(pa.string())), ("longest", pa.int64()), ("longest_at", pa.int64()), ("longest_item", pa.string())])
    return pa.array(out, kind)


def item_blocks(benchmark: DataFrame, most: int = BLOCK_WORDS, window: int = WINDOW) -> Iterator[Items]:
    """Read the benchmark in blocks of at most ``most`` words, or one longer item."""
    names, texts, held = [], [], 0
    for r in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        size = len(r.text or "") // 2 + 1
        if texts and held + size > most:
            yield index_items(names, texts, window)
            names, texts, held = [], [], 0
        names.append(r.item_id)
        texts.append(r.text)
        held += size
    if texts:
        yield index_items(names, texts, window)


def with_matches(documents: DataFrame, benchmark: DataFrame, name: str = "match", window: int = WINDOW,
                 block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add a struct column ``name`` (see ``MATCH``) with the windows of benchmark items found in each text.

    Each further block of a long benchmark is one more pass over the documents.
    """
    context = documents.sparkSession.sparkContext
    parts: list[str] = []
    out = documents
    for items in item_blocks(benchmark, block_words, window):
        if parts:
            out = out.checkpoint()
        sent, part = context.broadcast(items), unused_name(out, name)
        out = append_column(out, "text", StructField(part, MATCH, False), lambda texts, sent=sent: _matches(texts, sent.value))
        parts.append(part)
    if not parts:
        empty = index_items([], [], window)
        return append_column(documents, "text", StructField(name, MATCH, False), lambda texts: _matches(texts, empty))
    return out if len(parts) == 1 else _merged(out, documents.columns, parts, name)


def _merged(found: DataFrame, columns: list[str], parts: list[str], name: str) -> DataFrame:
    """Join what several benchmark blocks found in the same documents."""
    spans = F.array_sort(F.concat(*[F.col(f"{p}.hits") for p in parts]))
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")
    hits = F.aggregate(spans, empty, lambda done, x: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["start"]),
        F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(x))))
    best = F.greatest(*[F.struct(F.col(f"{p}.longest"), F.col(f"{p}.longest_at"), F.col(f"{p}.longest_item")) for p in parts])
    return found.select(*[f"`{c}`" for c in columns], F.struct(
        F.col(f"{parts[0]}.n_words"), hits.alias("hits"),
        F.array_distinct(F.concat(*[F.col(f"{p}.items") for p in parts])).alias("items"), best["longest"].alias("longest"),
        best["longest_at"].alias("longest_at"), best["longest_item"].alias("longest_item")).alias(name))


def clean_documents(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no window with the benchmark, with their own columns."""
    name = unused_name(documents, "match")
    found = with_matches(documents, benchmark, name, window)
    return found.where(F.size(f"{name}.hits") == 0).select(*[f"`{c}`" for c in documents.columns])


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words are in such passages."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = with_matches(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    n_hit = F.aggregate("match.hits", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select(
        "doc_id", "match.n_words", n_hit.alias("n_hit"), F.size("match.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("match.items"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        "match.longest", "match.longest_at", "match.longest_item")
