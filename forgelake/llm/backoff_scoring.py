"""Language-model scores from a weighted backoff automaton.

The model is a smoothed bigram model.  As an automaton it has a root and one state for
each word seen in training; a seen pair of words is an arc from the first word's state,
weighted by its log-probability, and every state has a failure arc to the root, which
has an arc for every word.  A text is scored in one walk from left to right that carries
the state and adds up the weights.

The whole automaton never exists in one place.  Texts are stored in blocks of numbered
words; each block asks for the training counts of the words and pairs that it holds,
gets them from the key ranges where all blocks' counts are summed, and builds just the
part of the automaton that its own texts can reach.

Defined results: a null or blank text is one end token; a null id is in training;
without training texts every token has base probability 1; repeated rows are scored
alike; an empty table gives no rows.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from forgelake.llm.words import SPACED_LOWER, Text, mix, slices, small_batches, split_words
from forgelake.session import new_run_dir, ship_package

#: Text bytes of a block; scoring one takes some 20 times as much memory.
BLOCK_BYTES = 4 << 20

#: Blocks sent at once to a Python worker.
SENT_BLOCKS = 4

#: Words and pairs whose counts are summed in one task, about.
RANGE_KEYS = 1_000_000

#: Weight of the shorter context, in observed continuations of the longer one.
PRIOR = 50.0

_END, _START = np.uint64(0x5BD1E9955BD1E995), np.uint64(0x27D4EB2F165667C5)


def planes(values: np.ndarray) -> bytes:
    """The bytes of integers, all lowest bytes first: small values then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _listed(values: pa.Array) -> pa.ListArray:
    """One row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


@dataclass
class Block:
    """Texts as numbers into ``words``, the sorted hashes of all their tokens, each text closed by an end token."""

    words: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Per token, the token before it (the start mark at first) and itself, as one number; the starts of texts."""
        start = np.searchsorted(self.words, _START)
        first = np.cumsum(self.counts) - self.counts
        before = np.concatenate(([start], self.tokens[:-1])).astype(np.int64)
        before[first] = start
        return before * len(self.words) + self.tokens, first

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all words and pairs, ascending, with the order that sorts them; the distinct pairs; each token's pair.

        Hashes of words end in a 1 bit, of pairs and the start mark in a 0 bit.
        """
        codes, _ = self.pairs()
        distinct, which = np.unique(codes, return_inverse=True)
        left, right = np.divmod(distinct, len(self.words))
        one, two = np.uint64(1), ~np.uint64(1)
        single = np.where(self.words == _START, self.words & two, self.words | one)
        double = mix(self.words[left] * np.uint64(0x9E3779B97F4A7C15) + self.words[right]) & two
        keys = np.concatenate((single, double))
        order = np.argsort(keys, kind="stable")
        return keys[order], order, distinct, which


def make_block(texts: list[Text]) -> Block:
    """Number the words of some pieces of text."""
    hashes, counts = [], []
    for text in texts:
        words = split_words(text, SPACED_LOWER)
        n = words.counts()
        closed = np.full(len(words.hashes) + len(n), _END)
        closed[np.arange(len(words.hashes)) + words.row_of()] = words.hashes
        hashes.append(closed)
        counts.append(n + 1)
    found, tokens = np.unique(np.concatenate([*hashes, [_START]]), return_inverse=True)
    return Block(found, tokens[:-1].astype(np.int32), np.concatenate(counts))


def own_counts(block: Block, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending keys of a block and how often its training texts hold each."""
    keys, order, distinct, which = block.keys()
    counted = np.repeat(trained, block.counts)
    single = np.bincount(block.tokens[counted], minlength=len(block.words))
    single[np.searchsorted(block.words, _START)] = trained.sum()
    double = np.bincount(which[counted], minlength=len(distinct))
    return keys, np.concatenate((single, double))[order].astype(np.int32)


@dataclass
class Automaton:
    """Arcs sorted by ``state * n_symbols + symbol``; state 0 is the root and has an arc for every symbol."""

    n_symbols: int
    arcs: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    failure: np.ndarray  # weight of each state's failure arc to the root
    start: int

    def walk(self, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum of weights of each text; all texts advance together, the longest first in line."""
        order = np.argsort(-counts, kind="stable")
        first, length = (np.cumsum(counts) - counts)[order], counts[order]
        total, state = np.zeros(len(counts)), np.full(len(counts), self.start)
        ended = np.searchsorted(-length, -np.arange(int(length[0]) if len(length) else 0), "left")
        for step, n in enumerate(ended.tolist()):
            symbol = tokens[first[:n] + step]
            at = np.searchsorted(self.arcs, state[:n] * self.n_symbols + symbol)
            missed = self.arcs[np.minimum(at, len(self.arcs) - 1)] != state[:n] * self.n_symbols + symbol
            at[missed] = symbol[missed]  # the root's arcs come first
            total[:n] += self.weights[at] + np.where(missed, self.failure[state[:n]], 0.0)
            state[:n] = self.targets[at]
        out = np.empty(len(counts))
        out[order] = total
        return out


def build_automaton(block: Block, totals: np.ndarray, n_tokens: int, n_types: int, prior: float = PRIOR) -> tuple[Automaton, np.ndarray]:
    """The part of the model that a block can reach, and the training count of each of its words."""
    _, order, distinct, _ = block.keys()
    counts = np.empty(len(totals), np.int64)
    counts[order] = totals
    n = len(block.words)
    single, double = counts[:n], counts[n:]
    start = int(np.searchsorted(block.words, _START))
    base = (np.where(np.arange(n) == start, 0, single) + 1) / (n_tokens + n_types + 1)
    state = np.where(single > 0, np.arange(n) + 1, 0)
    seen = double > 0
    left, right = np.divmod(distinct[seen], n)
    weight = np.log10((double[seen] + prior * base[right]) / (single[left] + prior))
    automaton = Automaton(
        n, np.concatenate((np.arange(n), (left + 1) * n + right)), np.concatenate((np.log10(base), weight)),
        np.concatenate((state, state[right])), np.concatenate(([0.0], np.log10(prior / (single + prior)))), int(state[start]))
    return automaton, np.where(np.arange(n) == start, 0, single)


def joined(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Join small batches until they hold ``size`` bytes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def store_blocks(documents: DataFrame, folder: str) -> DataFrame:
    """Write texts as numbered words: one row per block, with the ids and roles of its documents."""
    ship_package(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in joined(batches, BLOCK_BYTES // 2):
            for first, end, piece in slices(batch.column(1), BLOCK_BYTES):
                text = pa.LargeStringArray.from_buffers(len(piece), pa.py_buffer(piece.offsets), pa.py_buffer(piece.data))
                trained = batch.column(2)[first:end].to_numpy(zero_copy_only=False)
                block = make_block([t for _, _, t in slices(text)])
                yield pa.RecordBatch.from_arrays([
                    pa.array([uuid.uuid4().int >> 65]), _listed(batch.column(0)[first:end]), _listed(pa.array(trained)),
                    _listed(pa.array(block.counts)), pa.array([len(block.tokens)]),
                    pa.array([planes(block.words)]), pa.array([planes(block.tokens)])],
                    ["block", "ids", "trained", "counts", "n_tokens", "words", "tokens"])

    with small_batches(documents.sparkSession):
        documents.select("doc_id", "text", "trained").mapInArrow(
            number, f"block long, ids array<{kind}>, trained array<boolean>, counts array<long>, n_tokens long, words binary, tokens binary"
        ).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def _block(row: dict) -> Block:
    return Block(from_planes(row["words"], np.uint64), from_planes(row["tokens"], np.int32), np.array(row["counts"], np.int64))


def _ranges(keys: np.ndarray, n: int) -> np.ndarray:
    """Bounds of ``n`` equal key ranges among ascending keys."""
    part = ((keys >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
    return np.searchsorted(part, np.arange(n + 1, dtype=np.uint64))


def gather_counts(blocks: DataFrame, n_ranges: int, folder: str) -> DataFrame:
    """Training counts over all blocks, for each block the ones that it asks for, in order of their keys."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                keys, counts = own_counts(_block(row), np.array(row["trained"], bool))
                bounds = _ranges(keys, n_ranges)
                held = np.flatnonzero(np.diff(bounds)).tolist()
                spans = [(r, int(bounds[r]), int(bounds[r + 1])) for r in held]
                yield pa.RecordBatch.from_arrays([
                    pa.array(held, pa.int64()), pa.array([row["block"]] * len(held), pa.int64()),
                    pa.array([planes(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in spans], pa.binary()),
                    pa.array([planes(counts[a:b]) for _, a, b in spans], pa.binary())], ["part", "block", "keys", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(from_planes(x, np.uint64), dtype=np.uint64) for x in table["keys"].to_pylist()]
        counts = [from_planes(x, np.int32) for x in table["counts"].to_pylist()]
        distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(which, np.concatenate(counts)).astype(np.int64)
        words = totals[(distinct & np.uint64(1)) == 1]
        ends = np.cumsum([len(k) for k in keys])
        none = [0] * (len(keys) - 1)
        return pa.table({
            "block": table["block"], "part": table["part"],
            "totals": pa.array([planes(totals[which[e - len(k) : e]]) for k, e in zip(keys, ends)], pa.binary()),
            "n_tokens": pa.array([int(words.sum()), *none]), "n_types": pa.array([int((words > 0).sum()), *none])})

    asked = blocks.select("block", "trained", "counts", "words", "tokens").mapInArrow(ask, "part long, block long, keys binary, counts binary")
    with small_batches(blocks.sparkSession, SENT_BLOCKS):
        (asked.groupBy("part").applyInArrow(answer, "block long, part long, totals binary, n_tokens long, n_types long")
         .write.parquet(folder))
    return blocks.sparkSession.read.parquet(folder)


def score(documents: DataFrame, prior: float = PRIOR) -> DataFrame:
    """Score column ``text``, learning from the rows whose column ``trained`` is true.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (add-one unigrams) and score (the automaton's).
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "scoring")
    blocks = store_blocks(documents, f"{folder}/blocks")
    n_held = blocks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    counted = gather_counts(blocks, max(1, math.ceil(n_held / RANGE_KEYS)), f"{folder}/counts")
    n_tokens, n_types = counted.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_types"), F.lit(0))).first()

    def walk(held: pa.Table, counts: pa.Table) -> pa.Table:
        row, parts = held.to_pylist()[0], counts.sort_by("part")["totals"].to_pylist()
        block = _block(row)
        automaton, single = build_automaton(block, np.concatenate([from_planes(x, np.int64) for x in parts]), n_tokens, n_types, prior)
        first = np.cumsum(block.counts) - block.counts
        known = single[block.tokens]
        return pa.table({
            "doc_id": held["ids"].combine_chunks().flatten(), "held_out": ~np.array(row["trained"], bool), "n_tokens": block.counts,
            "n_known": np.add.reduceat((known > 0).astype(np.int64), first), "train_tokens": np.full(len(first), n_tokens, np.int64),
            "base_score": np.add.reduceat(np.log10((known + 1) / (n_tokens + n_types + 1)), first),
            "score": automaton.walk(block.tokens, block.counts)})

    kind = documents.schema["doc_id"].dataType
    schema = StructType([StructField("doc_id", kind), StructField("held_out", BooleanType())]
                        + [StructField(c, LongType()) for c in ("n_tokens", "n_known", "train_tokens")])
    schema = schema.add("base_score", "double").add("score", "double")
    return (blocks.groupBy("block").cogroup(counted.select("block", "part", "totals").groupBy("block")).applyInArrow(walk, schema))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model of those whose id's CRC-32 doesn't leave 2 when divided by 7."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    trained = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 != 2, F.lit(True))
    return score(documents.withColumn("trained", trained))
