"""Aligning the tokens of two tokenizers, to compare their vocabularies or carry over labels.

Both tokenizers cut the same bytes.  The ends of their tokens are two ascending lists, and
merging them yields every overlap of a token of A with one of B; where both end at the same
byte, a group of tokens that cover the same text is complete.

The merge is cut into pieces of equal work along its diagonals: a binary search on each
diagonal finds how far the merge has come in either list after so many steps.  Pieces are
merged on their own, so a very long text is no different from many short ones; groups that
lie across pieces are stitched by a running count of the groups closed before each piece.

How often ids of A and B are linked in all documents is found by blocks of documents: each
block sends one row per pair of ids, however often it holds it, and gets one row back.

Defined results: a null or empty text has no tokens, nor has one that a tokenizer changes,
so that the joined bytes of its tokens differ from the text; documents that share an id keep
a row each; no documents give no rows; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.llm.components import saved
from forgelake.session import ship_package

#: Steps of the merge in one piece, text bytes tokenized at once, and text bytes in a block, unless one text has more.
PIECE_STEPS, BATCH_BYTES, BLOCK_BYTES = 1 << 16, 1 << 20, 1 << 25


# -- merging -------------------------------------------------------------------------

@dataclass
class Overlaps:
    """For each overlap, in order: the positions of its tokens and the number of its group."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray


def diagonal_cuts(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """How many items of two ascending lists a merge has taken after each multiple of ``steps``; equal items are taken together."""
    taken = np.append(np.arange(0, len(a) + len(b), steps), len(a) + len(b))
    low, high = np.maximum(taken - len(b), 0), np.minimum(taken, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        # On the diagonal, a's next item still belongs before b's last one.
        more = (low < high) & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(taken - middle - 1, 0, len(b) - 1)])
        low, high = np.where(more, middle + 1, low), np.where(more | (low >= high), high, middle)
    i, j = low, taken - low
    inside = (i > 0) & (j < len(b))
    return i, j + (inside & (a[np.maximum(i, 1) - 1] == b[np.minimum(j, len(b) - 1)]))


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> Overlaps:
    """All overlaps of tokens that end at ``a`` and at ``b``.  Both ascend strictly, start at 0 and have the same last end."""
    if not len(a):
        return Overlaps(*np.zeros((3, 0), np.int64))
    i, j = diagonal_cuts(a, b, steps)
    found, groups = [], 0
    for k in range(len(i) - 1):
        ends_a, ends_b = a[i[k] : i[k + 1]], b[j[k] : j[k + 1]]
        merged = np.sort(np.concatenate((ends_a, ends_b)), kind="stable")
        if not len(merged):  # its only end went to the piece before
            continue
        last = np.append(merged[1:] != merged[:-1], True)
        ends = merged[last]  # each end closes one overlap
        in_a, in_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        closed = np.diff(np.flatnonzero(last), prepend=-1) == 2
        before = np.cumsum(closed) - closed
        found.append((i[k] + in_a, j[k] + in_b, groups + before))
        groups += int(closed.sum())
    return Overlaps(*(np.concatenate(x) for x in zip(*found)))


# -- tokenizers ----------------------------------------------------------------------

#: How a byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class ByteTokenizer:
    """A byte-level BPE vocabulary, read from a file of ranks at ``path``.  A space is put before each text."""

    path: str
    split: str = SPLIT

    def load(self):
        from tiktoken import Encoding

        with open(self.path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = Encoding("bytes", pat_str=self.split, mergeable_ranks=ranks, special_tokens={})
        return lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], sorted(ranks, key=ranks.get)


@dataclass(frozen=True)
class PieceTokenizer:
    """A sentencepiece model, read from ``path``, that puts a space before each text itself."""

    path: str

    def load(self):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=self.path)
        piece = lambda i: bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        return lambda texts: model.encode(texts, num_threads=1), [piece(i) for i in range(model.get_piece_size())]


@cache
def _loaded(tokenizer):
    """Loaded once in each Python worker."""
    encode, pieces = tokenizer.load()
    return encode, pieces, np.array([len(p) for p in pieces])


def encode(texts: list[str], tokenizer) -> list[np.ndarray]:
    """Each text's ids; none if their joined bytes aren't a space and the text."""
    run, pieces, _ = _loaded(tokenizer)
    return [np.array(ids if b"".join([pieces[i] for i in ids]) == b" " + t.encode() else [], np.int64) for t, ids in zip(texts, run(texts))]


# -- documents -----------------------------------------------------------------------

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<int>"
PAIR = "link int, a int, b int, n long"

#: What follows an id in the text of groups: an id of the same side, the other side, or the next group.
MARKS = ",|;"


@cache
def _marked_ids(n: int) -> list[str]:
    """The text of each id below ``n`` with each mark."""
    return [f"{i}{mark}" for i in range(n) for mark in MARKS]


def group_texts(ids: tuple[np.ndarray, np.ndarray], groups: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """In order of the groups, each id of A and B with the mark that follows it, as in ``a1,a2|b1;a3|b2,b3;``."""
    n, m = map(len, ids)
    place = np.arange(n) + np.searchsorted(groups[1], groups[0]), np.arange(m) + np.searchsorted(groups[0], groups[1], "right")
    code, side = np.zeros(n + m, np.int64), np.zeros(n + m, np.int64)
    code[place[0]], code[place[1]], side[place[1]] = ids[0], ids[1], 1
    mark = np.where(side == np.append(side[1:], 0), 0, 1 + side)
    # Every group holds ids of both sides, so a step from B to A begins the next one.
    texts = _marked_ids(int(code.max()) + 1) if len(code) else []
    return [texts[c] for c in (code * len(MARKS) + mark).tolist()]


@dataclass
class Aligned:
    """Some texts' tokens and groups; text i ends at ``ends_a[i]`` and ``ends_b[i]`` tokens and ``ends[i]`` links."""

    ends_a: np.ndarray
    ends_b: np.ndarray
    ends: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    links: np.ndarray


def align_texts(texts: list[str], a, b) -> Aligned:
    """Align texts by two tokenizers; a link is its id of A times 2**32, plus its id of B."""
    both = [(x, y) if len(x) and len(y) else (x[:0], y[:0]) for x, y in zip(encode(texts, a), encode(texts, b))]
    ids = tuple(np.concatenate([x[side] for x in both]) for side in (0, 1))
    ends_a, ends_b = (np.cumsum([0, *[len(x[side]) for x in both]]) for side in (0, 1))
    met = overlaps(*[np.cumsum(_loaded(t)[2][x]) for t, x in zip((a, b), ids)])
    groups = tuple(np.zeros(len(x), np.int64) for x in ids)
    groups[0][met.a], groups[1][met.b] = met.group, met.group
    written, at = group_texts(ids, groups), ends_a + ends_b
    first = np.append(groups[0], met.group[-1] + 1 if len(met.group) else 0)[ends_a]  # every group has a token of A
    return Aligned(ends_a, ends_b, np.searchsorted(met.a, ends_a), np.diff(first),
                   ["".join(written[i:j])[:-1] for i, j in zip(at, at[1:])], (ids[0][met.a] << 32) | ids[1][met.b])


class Block:
    """Numbers the distinct links of a block of documents and counts them."""

    def __init__(self):
        self.name, self.bytes = uuid.uuid4().hex, 0
        self.known, self.number, self.count = np.zeros((3, 0), np.int64)

    def add(self, links: np.ndarray) -> np.ndarray:
        """The number of each link in the block."""
        found, place, times = np.unique(links, return_inverse=True, return_counts=True)
        new = np.setdiff1d(found, self.known, assume_unique=True)
        order = np.argsort(np.concatenate((self.known, new)), kind="stable")
        self.number = np.concatenate((self.number, len(self.known) + np.arange(len(new))))[order]
        self.count = np.concatenate((self.count, np.zeros(len(new), np.int64)))[order]
        self.known = np.concatenate((self.known, new))[order]
        at = np.searchsorted(self.known, found)
        self.count[at] += times
        return self.number[at][place]

    def rows(self, field: str, columns: list[pa.Array]) -> pa.RecordBatch:
        """Rows of the block that have only ``document`` or only ``pair``."""
        parts = []
        for name, schema in (("document", _arrow(DOCUMENT)), ("pair", _arrow(PAIR))):
            parts.append(pa.StructArray.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], fields=list(schema)) if name == field
                         else pa.nulls(len(columns[0]), pa.struct(list(schema))))
        return pa.RecordBatch.from_arrays([pa.array([self.name] * len(columns[0])), *parts], ["block", "document", "pair"])

    def pairs(self) -> Iterator[pa.RecordBatch]:
        for k in range(0, len(self.known), 1 << 16):
            part = slice(k, k + (1 << 16))
            yield self.rows("pair", [pa.array(x) for x in (self.number[part], self.known[part] >> 32, self.known[part] & 0xFFFFFFFF, self.count[part])])


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split(" ") for f in schema.split(", "))])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str], int]]:
    """Ids and texts of rows with about ``BATCH_BYTES`` of text, or of one longer text, and their bytes."""
    for batch in batches:
        texts = batch.column(1).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
        first, before = 0, 0
        while first < len(batch):
            end = max(first + 1, int(np.searchsorted(ends, before + BATCH_BYTES, "right")))
            yield batch.column(0)[first:end], texts[first:end].to_pylist(), int(ends[end - 1]) - before
            first, before = end, int(ends[end - 1])


def align(documents: DataFrame, a, b, hashed: bool = False) -> tuple[DataFrame, DataFrame]:
    """Align the texts of ``documents`` (doc_id, text); returns documents and pairs, computed once and stored.

    Documents have block, doc_id, n_a, n_b, n_groups, the groups as text ``a1,a2|b1;a3|b2,b3``
    (or, if ``hashed``, its SHA-256) and each link's number in the block.  Pairs have block,
    link (its number), the ids a and b, and n, how many links of the block hold them.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block()
        for ids, texts, size in _pieces(batches):
            if block.bytes and block.bytes + size > BLOCK_BYTES:
                yield from block.pairs()
                block = Block()
            block.bytes += size
            done = align_texts(texts, a, b)
            groups = [hashlib.sha256(g.encode()).hexdigest() if g and hashed else g for g in done.groups]
            links = pa.ListArray.from_arrays(pa.array(done.ends, pa.int32()), pa.array(block.add(done.links), pa.int32()))
            yield block.rows("document", [ids, *map(pa.array, (np.diff(done.ends_a), np.diff(done.ends_b), done.n_groups)), pa.array(groups, pa.string()), links])
        yield from block.pairs()

    both = saved(documents.select("doc_id", "text").mapInArrow(run, f"block string, document struct<{_fields(DOCUMENT)}>, pair struct<{_fields(PAIR)}>"))
    return tuple(both.where(f"{name} is not null").select("block", f"{name}.*") for name in ("document", "pair"))


def _fields(schema: str) -> str:
    return ", ".join(f.replace(" ", ": ", 1) for f in schema.split(", "))


def pair_counts(pairs: DataFrame) -> DataFrame:
    """How many links hold each pair of ids, and whether no other id of A is linked with b more often: a, b, n, best."""
    total = saved(pairs.groupBy("a", "b").agg(F.sum("n").alias("n")))
    most = total.groupBy("b").agg(F.max("n").alias("most"))
    return total.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def with_support(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add to aligned documents how common their links are: n_links, n_best (links that are the best for their b) and count_sum."""
    counted = pairs.select("block", "link", "a", "b").join(pair_counts(pairs), ["a", "b"]).select(F.col("block").alias("of"), "link", "n", "best")

    def support(docs: pa.Table, links: pa.Table) -> pa.Table:
        n, best = np.zeros((2, len(links)), np.int64)
        n[links["link"].to_numpy()], best[links["link"].to_numpy()] = links["n"].to_numpy(), links["best"].to_numpy()
        made = []
        for batch in docs.to_batches():
            column = batch.column("links")
            ends, held = np.asarray(column.offsets), np.asarray(column.values)
            sums = [np.diff(np.concatenate(([0], np.cumsum(x[held[ends[0] : ends[-1]]])))[ends - ends[0]]) for x in (best, n)]
            made.append(pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *map(pa.array, (np.diff(ends).astype(np.int64), *sums))],
                                                   [*kept, "n_links", "n_best", "count_sum"]))
        return pa.Table.from_batches(made, schema)

    kept = ["doc_id", "n_a", "n_b", "n_groups", "groups"]
    schema = _arrow(result := "doc_id long, n_a long, n_b long, n_groups long, groups string, n_links long, n_best long, count_sum long")
    return documents.groupBy("block").cogroup(counted.groupBy("of")).applyInArrow(support, result)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary meet in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    a, b = ByteTokenizer(os.path.join(folder, "byte_bpe_50k.tiktoken")), PieceTokenizer(os.path.join(folder, "piece_bpe_32k.model"))
    found = with_support(*align(spark.read.parquet(f"{tables_dir}/documents.parquet"), a, b, hashed=True))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
