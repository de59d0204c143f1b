"""Splitting whole columns of text into hashed words with numpy.

Words are runs of bytes of one class.  In UTF-8 every byte of a character above
0x7F is itself above 0x7F, so a class that treats all those bytes alike never
cuts a character.  A word is represented by a 64-bit hash; two different words
of one corpus share a hash with a probability of about 2**-58 per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from forgelake.session import ship_package

#: Text bytes handled at once, each of which takes some 40 bytes while words are found; a longer document is a slice of its own.
SLICE_BYTES = 1 << 18

SPACES = b" \t\n\x0b\x0c\r"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15 | 1, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_table(separators: bytes, lower: bool = False) -> np.ndarray:
    """A 64-bit code per byte value: 0 for separators, the same for A-Z as for a-z if ``lower``."""
    table = _BYTE_CODES.copy()
    if lower:
        table[65:91] = table[97:123]
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


#: Words are what stands between white space.
SPACED = byte_table(SPACES)
SPACED_LOWER = byte_table(SPACES, lower=True)
#: Words are runs of ASCII letters, digits and characters above 0x7F, in lower case.
ALNUM_LOWER = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)
#: Words are whole lines.
LINES = byte_table(b"\n")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@dataclass
class Text:
    """The texts of some rows as one byte array; row i holds ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each row have their flag set."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(total[self.offsets])


@dataclass
class Words:
    """Words of some rows: row i has words ``rows[i]`` to ``rows[i + 1]``, each at bytes ``starts`` to ``ends``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts())


def text_of(column: pa.Array | pa.ChunkedArray) -> Text:
    """The bytes behind a string column, without a copy where there are no nulls; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return Text(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Text(held[at[0] : at[-1]], at - at[0])


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, Text]]:
    """Cut rows into runs of at most ``most`` text bytes, or one longer row: (first row, end row, text)."""
    text = text_of(column)
    first = 0
    while first < len(text):
        end = max(first + 1, int(np.searchsorted(text.offsets, text.offsets[first] + most, "right")) - 1)
        lo, hi = text.offsets[first], text.offsets[end]
        yield first, end, Text(text.data[lo:hi], text.offsets[first : end + 1] - lo)
        first = end


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse; kept between calls up to one slice."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        ups, downs = np.full(size, _MULTIPLIER), np.full(size, _INVERSE)
        ups[0] = downs[0] = 1
        tables = np.cumprod(ups), np.cumprod(downs)
        if n > SLICE_BYTES:
            return tables
        _powers = tables
    return _powers


def split_words(text: Text, table: np.ndarray) -> Words:
    """Find and hash the words of each row; a word never reaches over a row's end."""
    data, offsets = text.data, text.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = (table != 0)[data]
    held = offsets[:-1][np.diff(offsets) > 0]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[held] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[held[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    ups, downs = _power_tables(len(data))
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(table[data] * ups[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * downs[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(words: Words, n: int, whole: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words and the row of each.

    With ``whole``, a row of fewer words but at least one has a single run of all its words.
    """
    counts = words.counts()
    h, total = words.hashes, len(words.hashes)
    size = max(total - n + 1, 0)
    rolled = np.zeros(size, np.uint64)
    for k in range(n):
        rolled = rolled * _MULTIPLIER + h[k : k + size]
    full = np.maximum(counts - n + 1, 0)
    row = np.repeat(np.arange(len(counts)), full)
    first = np.cumsum(full) - full
    at = np.arange(len(row)) - first[row] + words.rows[row]
    out = mix(rolled[at])
    short = np.flatnonzero((counts > 0) & (counts < n)) if whole else ()
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            there = counts[short] > k
            step = h[np.minimum(words.rows[short] + k, total - 1)]
            extra = np.where(there, extra * _MULTIPLIER + step, extra)
        out = np.concatenate((out, mix(extra ^ mix(counts[short].astype(np.uint64)))))
        row = np.concatenate((row, short))
    return out, row


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield fn(batch)

    return df.mapInArrow(run, schema)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """What runs meanwhile sends at most ``rows`` rows at once to Python workers.

    A batch of texts is held on both sides, so Spark's usual 10,000 rows can take more memory than the work on them.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    if not 0 < int(before) <= rows:
        spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def append_column(df: DataFrame, text: str, field: StructField, fn: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Add a column that ``fn`` makes from column ``text``, batch by batch; all other columns stay."""
    at = df.columns.index(text)

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, fn(batch.column(at))], [*batch.schema.names, field.name])

    return map_batches(df, add, StructType([*df.schema.fields, field]))
