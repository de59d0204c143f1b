"""Grouping spelling variants: frequent words and the rare ones that are one letter away.

Words of a vocabulary are compared by bit-sliced sets.  For each position and letter, a
bitset over the words says which of them have that letter there.  A word is then compared
with 64 others at once: letter by letter, three bitsets follow which of them agree so far
without an error, with one letter replaced, and with one letter more, for which the
positions are shifted by one.

One error leaves the beginning, the end, or a shorter piece of both unchanged.  So words are
first dealt to groups that share such a piece, and only words of a group are compared.
Pieces grow with the word, which keeps groups small in large vocabularies; a group that is
large all the same is compared slice by slice, in bounded memory apart from its words.

Defined results: a null text has no words; a word that stands alone has no form and is its
own root; of equally frequent near words the smallest in code-point order is the form; no
documents give no rows; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.llm.components import saved
from forgelake.session import ship_package

#: Letters of words, as a character class.
LETTERS = "A-Za-zÀ-ÿ"

#: Rows compared together, unless one group has more; bitsets and pairs of a word and a bitset held at once.
RUN_ROWS, SLICE_SETS, SLICE_PAIRS = 1 << 13, 1 << 11, 1 << 18

NEAR = "word string, near string, near_n long"


def word_counts(documents: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Words of at least ``shortest`` letters that occur ``least`` times or more: word, n.  Only A-Z are lower-cased."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return documents.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def groups(words: DataFrame) -> DataFrame:
    """Rows size, side, piece, word and n: words one letter apart share a size, side and piece.

    ``size`` is the length of the shorter of two words, so each word is dealt for its own
    length and for that of words with a letter less.
    """
    length = F.length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where("size > 0")
    whole = F.expr("size * 2 div 3").cast("int")
    rest = F.col("size") - whole
    start, end = (lambda n: F.substring("word", F.lit(1), n)), (lambda n: F.substring("word", -n, n))
    pieces = F.array(start(whole), end(whole), F.concat(start(rest), end(rest)))
    return sized.select("size", F.posexplode(pieces).alias("side", "piece"), "word", "n")


def _same_piece(codes: np.ndarray, length: np.ndarray, a: np.ndarray, b: np.ndarray, size: int, side: int) -> np.ndarray:
    """Whether words ``a`` and ``b`` share their beginning (side 0) or their end (side 1)."""
    step = np.arange(size * 2 // 3)
    at = lambda rows: codes[rows[:, None], step + (length[rows] - len(step))[:, None] * side]
    return (at(a) == at(b)).all(axis=1)


def near_rows(words: list[str], size: int, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group whose words differ by one letter, the shorter having ``size`` letters.

    ``group`` has ascending numbers; lengths are ``size`` or one more.
    """
    codes = np.array(words, f"U{size + 1}").view(np.uint32).reshape(len(words), size + 1)
    letters, letter = np.unique(codes, return_inverse=True)
    letter = letter.reshape(codes.shape)
    length = np.where(codes[:, size] != 0, size + 1, size)
    short = np.flatnonzero(length == size)
    # Each set of up to 64 rows belongs to one group.
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    held = np.diff(np.append(starts, len(group)))
    sets = -(-held // 64)
    of = np.repeat(np.arange(len(starts)), sets)
    first = starts[of] + 64 * (np.arange(len(of)) - np.repeat(np.cumsum(sets) - sets, sets))
    # Words to compare with each set: the shorter ones of its group.
    low, high = np.searchsorted(short, starts)[of], np.searchsorted(short, starts + held)[of]
    asked = np.concatenate(([0], np.cumsum(high - low)))
    out, k = [(np.zeros(0, np.int64),) * 2], 0
    while k < len(of):
        end = min(k + SLICE_SETS, max(k + 1, int(np.searchsorted(asked, asked[k] + SLICE_PAIRS, "right")) - 1))
        rows = np.arange(first[k], min(first[end - 1] + 64, starts[of[end - 1]] + held[of[end - 1]]))
        place = np.searchsorted(first[k:end], rows, "right") - 1
        bit = np.uint64(1) << (rows - first[k:end][place]).astype(np.uint64)
        having = np.zeros((end - k, size + 1, len(letters)), np.uint64)
        np.bitwise_or.at(having, (place[:, None], np.arange(size + 1), letter[rows]), bit[:, None])
        longer = np.zeros(end - k, np.uint64)
        np.bitwise_or.at(longer, place, np.where(length[rows] > size, bit, np.uint64(0)))
        every = np.zeros(end - k, np.uint64)
        np.bitwise_or.at(every, place, bit)
        times = high[k:end] - low[k:end]
        other = np.repeat(np.arange(end - k), times)
        word = short[np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - low[k:end], times)]
        same, replaced, added = every[other], np.zeros(len(other), np.uint64), np.zeros(len(other), np.uint64)
        for j in range(size):
            here = having[other, j, letter[word, j]]
            added = (added | same) & having[other, j + 1, letter[word, j]]
            replaced = (replaced & here) | same
            same = same & here
        near = (replaced & ~same & ~longer[other]) | ((added | same) & longer[other])
        hit = np.flatnonzero(near)
        pair, at = np.nonzero(np.unpackbits(near[hit].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        a, b = word[hit[pair]], first[k:end][other[hit[pair]]] + at
        once = (length[b] > size) | (a < b)
        out.append((a[once], b[once]))
        k = end
    a, b = (np.concatenate(x) for x in zip(*out))
    return a, b


def _near(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Near words of whole groups, in both directions; a pair that shares several groups is given by the first."""
    sizes, sides = rows["size"].to_numpy(), rows["side"].to_numpy()
    pieces, words = np.array(rows["piece"].to_pylist(), object), rows["word"].to_pylist()
    changed = np.concatenate(([True], (sizes[1:] != sizes[:-1]) | (sides[1:] != sides[:-1]) | (pieces[1:] != pieces[:-1])))
    group = np.cumsum(changed)
    alone = np.bincount(group)[group] == 1
    for size in np.unique(sizes[~alone]):
        at = np.flatnonzero((sizes == size) & ~alone)
        own = [words[i] for i in at]
        a, b = near_rows(own, int(size), group[at])
        codes = np.array(own, f"U{size + 1}").view(np.uint32).reshape(len(own), size + 1)
        length, side = np.where(codes[:, size] != 0, size + 1, size), sides[at][a]
        new = np.ones(len(a), bool)
        for earlier in (0, 1):
            new &= ~((side > earlier) & _same_piece(codes, length, a, b, int(size), earlier))
        a, b = at[a[new]], at[b[new]]
        word, near = np.concatenate((a, b)), np.concatenate((b, a))
        for k in range(0, len(word), 1 << 16):
            yield pa.RecordBatch.from_arrays(
                [rows["word"].take(word[k : k + (1 << 16)]).combine_chunks(), rows["word"].take(near[k : k + (1 << 16)]).combine_chunks(),
                 rows["n"].take(near[k : k + (1 << 16)]).combine_chunks()], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced letter, both ways: word, near, near_n."""
    ship_package(words.sparkSession)
    key = ["size", "side", "piece"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = lambda batch, row: tuple(batch.column(k)[row].as_py() for k in range(3))
        for batch in batches:
            if not len(batch):
                continue
            open_group = last(batch, -1)
            if sum(map(len, held)) >= RUN_ROWS and last(held[0], 0) != open_group:
                # Rows of the group that ends this batch may follow, so they wait.
                rows = pa.Table.from_batches([*held, batch])
                cut = len(rows)
                while cut and tuple(rows[k][cut - 1].as_py() for k in key) == open_group:
                    cut -= 1
                yield from _near(rows.slice(0, cut))
                held = rows.slice(cut).combine_chunks().to_batches()
            else:
                held.append(batch)
        if held:
            yield from _near(pa.Table.from_batches(held))

    return groups(words).repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, NEAR)


def variants(words: DataFrame, times: int = 10) -> DataFrame:
    """For each of ``words`` (word, n): form, root, n, n_near and form_n.

    The form is the most frequent near word if it occurs at least ``times`` as often; the
    root is reached from form to form.  Each step multiplies n, so there are few.
    """
    words = saved(words)
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near").alias("near"))).alias("best"))
    formed = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                                     F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n"))
    known = F.col("near_n") >= times * F.col("n")
    formed = saved(formed.select("word", "n", "n_near", F.when(known, F.col("near")).alias("form"), F.when(known, F.col("near_n")).alias("form_n")))
    most = words.agg(F.max("n")).first()[0] or 1
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, times))))):
        roots = saved(roots)
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """The variants among all words of ``documents`` with seven letters or more that occur at least twice."""
    return variants(word_counts(documents))
