"""Token ids in fixed-width bit-packed files.

A file holds the ids of a run of documents, each closed by an end id.  Every id takes
the fewest bits that hold the vocabulary.  Ids lie in blocks; the index at the end of
the file holds the byte offset of each block and the first id of each document, so any
range of ids is read by its blocks alone and unpacked by numpy.

    magic | blocks ... | index (Arrow table) | index length, 8 bytes | magic

Documents are cut into ranges of their id, and each range is written by one task.  A
repeated task writes a file of a new name; the list of files names only those of the
tasks that counted, so lost executors leave stray files but no wrong ones.

Defined results: a null or empty text is an end id alone; documents that share an id
stand together, in any order; a null id comes first; no documents make no files.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forgelake.llm.words import SPACED, Text, slices, split_words
from forgelake.session import new_run_dir, ship_package

MAGIC = b"PACKIDS1"

#: Ids of one block; a multiple of 8, so that blocks end on whole bytes.
BLOCK_IDS = 1 << 16

#: Text bytes encoded at once.
PIECE_BYTES = 16 << 20


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Little-endian ids in ``bits`` bits each."""
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of packed data."""
    spread = np.zeros((n, 32), np.uint8)
    spread[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    return np.packbits(spread, axis=1, bitorder="little").view("<u4").ravel()


class TokenWriter:
    """Write documents' ids to one file, block by block."""

    def __init__(self, out, bits: int):
        self.out, self.bits, self.at = out, bits, len(MAGIC)
        self.rest = np.zeros(0, np.uint32)
        self.offsets: list[int] = []
        self.names: list[pa.Array] = []
        self.counts: list[np.ndarray] = []
        out.write(MAGIC)

    def add(self, names: pa.Array, counts: np.ndarray, ids: np.ndarray) -> None:
        self.names.append(names)
        self.counts.append(counts)
        self.rest = np.concatenate((self.rest, ids))
        full = len(self.rest) // BLOCK_IDS * BLOCK_IDS
        for k in range(0, full, BLOCK_IDS):
            self._block(self.rest[k : k + BLOCK_IDS])
        self.rest = self.rest[full:].copy()

    def _block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.offsets.append(self.at)
        self.out.write(data)
        self.at += len(data)

    def close(self) -> tuple[int, int]:
        """Write the index; returns the number of documents and of ids."""
        if len(self.rest):
            self._block(self.rest)
        counts = np.concatenate(self.counts)
        total = int(counts.sum())
        table = pa.table({"name": pa.chunked_array(self.names), "start": np.cumsum(counts) - counts})
        table = table.replace_schema_metadata({"bits": str(self.bits), "ids": str(total),
                                               "blocks": np.array(self.offsets, "<u8").tobytes().hex()})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        index = sink.getvalue().to_pybytes()
        self.out.write(index + len(index).to_bytes(8, "little") + MAGIC)
        self.out.close()
        return len(counts), total


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        tail = self.file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        length = int.from_bytes(tail[:8], "little")
        table = pa.ipc.open_stream(self.file.read_at(length, size - 16 - length)).read_all()
        about = {k.decode(): v.decode() for k, v in table.schema.metadata.items()}
        self.bits, self.total = int(about["bits"]), int(about["ids"])
        self.offsets = np.append(np.frombuffer(bytes.fromhex(about["blocks"]), "<u8").astype(np.int64), size - 16 - length)
        self.names = table["name"].combine_chunks()
        self.starts = np.append(table["start"].to_numpy(), self.total)

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the file; only their blocks are read."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK_IDS, (end - 1) // BLOCK_IDS
        data = self.file.read_at(int(self.offsets[last + 1] - self.offsets[first]), int(self.offsets[first]))
        return unpack(data, self.bits, min((last + 1) * BLOCK_IDS, self.total) - first * BLOCK_IDS)[start - first * BLOCK_IDS : end - first * BLOCK_IDS]

    def document(self, k: int) -> np.ndarray:
        return self.read(int(self.starts[k]), int(self.starts[k + 1]))


@dataclass(frozen=True)
class Encoding:
    """A tokenizer file and how to use it.

    ``by_word`` is for tokenizers that drop white space before anything else: each distinct
    word is then encoded once per piece of text, with the same ids.
    """

    path: str
    end_id: int
    by_word: bool = False

    def load(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def bits(self) -> int:
        """Bits that hold every id of the vocabulary and the end id."""
        return max(self.load().get_vocab_size(with_added_tokens=True) - 1, self.end_id, 1).bit_length()


def _ragged(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    return counts, np.fromiter((i for x in ids for i in x), np.uint32, int(counts.sum()))


#: A worker process runs many tasks; what it knows of one tokenizer's words stays for the next.
_held: dict[tuple[str, bool], KnownWords] = {}


def _known(tokenizer: Tokenizer, how: Encoding) -> KnownWords:
    key = how.path, tokenizer.encode_special_tokens
    if key not in _held:
        _held.clear()
        _held[key] = KnownWords(tokenizer)
    return _held[key]


def encode(column: pa.Array, tokenizer: Tokenizer, how: Encoding) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Encode a column piece by piece: (first row, end row, ids per row, ids), end ids included."""
    for first, end, piece in slices(column, PIECE_BYTES):
        if how.by_word:
            counts, ids = _encode_words(piece, _known(tokenizer, how))
        else:
            found = tokenizer.encode_batch_fast([t or "" for t in column[first:end].to_pylist()], add_special_tokens=False)
            counts, ids = _ragged([e.ids for e in found])
        closed = np.full(len(ids) + len(counts), how.end_id, np.uint32)
        closed[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
        yield first, end, counts + 1, closed


class KnownWords:
    """Ids of words met before, by the words' hashes; emptied when it holds ``most`` words."""

    def __init__(self, tokenizer: Tokenizer, most: int = 3_000_000):
        self.tokenizer, self.most = tokenizer, most
        self.clear()

    def clear(self) -> None:
        self.hashes, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def look_up(self, hashes: np.ndarray, words: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of ascending hashes start, how many each has, and all ids; ``words`` gives the new words' texts."""
        if len(self.hashes) > self.most:
            self.clear()
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero((at == len(self.hashes)) | (np.append(self.hashes, np.uint64(0))[at] != hashes))
        texts = words(new)
        sizes, found = [np.zeros(0, np.int64)], [self.ids]
        for k in range(0, len(texts), 10_000):
            n, ids = _ragged([e.ids for e in self.tokenizer.encode_batch_fast(texts[k : k + 10_000], add_special_tokens=False)])
            sizes.append(n)
            found.append(ids)
        lengths = np.concatenate(sizes)
        starts = np.cumsum(lengths) - lengths + len(self.ids)
        self.hashes, self.starts, self.lengths = (
            np.insert(old, at[new], more) for old, more in ((self.hashes, hashes[new]), (self.starts, starts), (self.lengths, lengths)))
        self.ids = np.concatenate(found)
        at = np.searchsorted(self.hashes, hashes)
        return self.starts[at], self.lengths[at], self.ids


def _encode_words(piece: Text, known: KnownWords) -> tuple[np.ndarray, np.ndarray]:
    text = pa.LargeStringArray.from_buffers(len(piece), pa.py_buffer(piece.offsets), pa.py_buffer(piece.data))
    parts, at, rows = [], [], []
    for first, _, part in slices(text):
        words = split_words(part, SPACED)
        base = piece.offsets[first]
        parts.append(words.hashes)
        at.append(np.stack((words.starts + base, words.ends + base)))
        rows.append(words.counts())
    hashes, spans = np.concatenate(parts), np.concatenate(at, axis=1)
    distinct, where, which = np.unique(hashes, return_index=True, return_inverse=True)
    data = piece.data.tobytes()
    starts, lengths, ids = known.look_up(distinct, lambda new: [data[a:b].decode() for a, b in spans[:, where[new]].T.tolist()])
    starts, lengths = starts[which], lengths[which]
    first = np.cumsum(lengths) - lengths
    out = ids[np.repeat(starts - first, lengths) + np.arange(int(lengths.sum()))]
    total = np.concatenate(([0], np.cumsum(lengths)))
    return np.diff(total[np.concatenate(([0], np.cumsum(np.concatenate(rows))))]), out


def write_token_files(documents: DataFrame, folder: str, how: Encoding, name: str = "doc_id") -> DataFrame:
    """Encode column ``text`` and write files in ascending order of column ``name`` below ``folder``.

    Returns the list of files, which is stored there too: path, n_docs, n_ids, and base, the ids of all files before.
    """
    spark = documents.sparkSession
    ship_package(spark)
    bits = how.bits()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        store, base = fs.FileSystem.from_uri(folder)
        writer = order = path = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                tokenizer, order = how.load(), batch.column(2)[0].as_py()
                store.create_dir(base, recursive=True)
                path = f"ids-{uuid.uuid4().hex}.bin"
                writer = TokenWriter(store.open_output_stream(f"{base}/{path}"), bits)
            for first, end, counts, ids in encode(batch.column(1), tokenizer, how):
                writer.add(batch.column(0)[first:end], counts, ids)
        if writer is not None:
            docs, ids = writer.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{path}", "part": order, "n_docs": docs, "n_ids": ids}])

    ordered = (documents.select(name, "text").repartitionByRange(F.col(name)).sortWithinPartitions(name)
               .withColumn("part", F.spark_partition_id()))
    listed = f"{folder}/files"
    ordered.mapInArrow(write, "path string, part long, n_docs long, n_ids long").write.parquet(listed)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(listed).withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_digests(files: DataFrame, name_type: str = "long") -> DataFrame:
    """Read listed token files back: per document its name, first id in the whole corpus, number of ids and their CRC-32."""
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file, k = TokenFile(row["path"]), 0
                while k < len(file.names):
                    end = max(k + 1, int(np.searchsorted(file.starts, file.starts[k] + 16 * BLOCK_IDS, "right")) - 1)
                    ids, at = file.read(int(file.starts[k]), int(file.starts[end])), file.starts[k : end + 1] - file.starts[k]
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [file.names[k:end], pa.array(file.starts[k:end] + row["base"]), pa.array(np.diff(at)), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])
                    k = end

    n = max(files.count(), 1)
    return (files.select("path", "base").repartition(n)
            .mapInArrow(read, f"doc_id {name_type}, start long, n_tokens long, ids_crc32 long"))


def store_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' ids below the shared checkpoint folder and return what the files hold."""
    how = Encoding(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, by_word=True)
    files = write_token_files(documents, new_run_dir(documents.sparkSession, "tokens"), how)
    return read_digests(files, documents.schema["doc_id"].dataType.simpleString())


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in the packed token files, with a checksum of its ids as read back."""
    return store_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
