"""Quality rules learned as a decision list.

A document is described by counts over its whole text.  Sequential covering
learns an ordered list of rules from labelled documents: each rule is a
conjunction of thresholds, grown until it covers no good document, pruned on rows
it was not grown on, and kept only if it is precise there.  The list becomes one
ordered Spark conditional expression, so people can read, edit and review it.

Defined results: a null or blank text has no words and fails the base rule; labels
that are null, repeated or without a document are ignored; without usable labels
the list is empty and the base rule alone decides; repeated rows are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from forgelake.llm.words import LINES, SPACED, Text, append_column, mix, slices, split_words, unused_name

#: Labelled documents that the rules are learned from, at most; chosen by a hash of the id.
SAMPLE_ROWS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks",
          "n_digits", "n_same_pairs", "n_ending_marks")

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_DIGITS = np.isin(np.arange(256), np.arange(48, 58))
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!?;:=_~^@{}[]()/\\+\"'`", np.uint8))
_NOT_CONTINUED = (np.arange(256) & 0xC0) != 0x80
_ROW = np.uint64(0x94D049BB133111EB)


def text_counts(text: Text) -> np.ndarray:
    """The counts of ``COUNTS`` for each row, one column each."""
    n = len(text)
    words = split_words(text, SPACED)
    row, h = words.row_of(), words.hashes
    inside = (SPACED != 0)[text.data]
    wordy = np.concatenate(([0], np.cumsum(inside, dtype=np.int64)))

    lines = split_words(text, LINES)
    full = wordy[lines.ends] > wordy[lines.starts]
    line_row = lines.row_of()[full]
    keys = mix(lines.hashes[full] + line_row.astype(np.uint64) * _ROW)
    order = np.argsort(keys)
    again = order[1:][keys[order][1:] == keys[order][:-1]]

    repeated = np.zeros(len(h) + 2, bool)
    if len(h) > 2:
        keys = mix((h[:-2] * np.uint64(3) + mix(h[1:-1])) * np.uint64(5) + mix(h[2:] ^ _ROW) + row[2:].astype(np.uint64) * _ROW)
        within = np.flatnonzero(row[:-2] == row[2:])
        ranked = np.sort(keys[within])
        twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
        if len(twice):
            at = within[twice[np.minimum(np.searchsorted(twice, keys[within]), len(twice) - 1)] == keys[within]]
            for k in range(3):
                repeated[at + k] = True
    same = (h[1:] == h[:-1]) & (row[1:] == row[:-1])
    last = text.data[words.ends - 1]
    marked = np.isin(last, np.frombuffer(b"!?*#$%&", np.uint8))
    per = lambda rows: np.bincount(rows, minlength=n)
    return np.stack((
        words.counts(), text.per_row(inside & _NOT_CONTINUED[text.data]), text.per_row(_SYMBOLS[text.data]), per(line_row[again]),
        per(row[repeated[: len(h)]]), per(line_row), text.per_row(_UPPER[text.data]), text.per_row(_MARKS[text.data]),
        text.per_row(_DIGITS[text.data]), per(row[1:][same]), per(row[marked])), axis=1)


def with_counts(documents: DataFrame, name: str) -> DataFrame:
    """Add a struct column ``name`` holding ``COUNTS`` of each text."""
    kind = StructType([StructField(c, LongType(), False) for c in COUNTS])

    def measure(column: pa.Array) -> pa.Array:
        found = [text_counts(text) for _, _, text in slices(column)] or [np.zeros((0, len(COUNTS)), np.int64)]
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in np.concatenate(found).T],
                                          fields=[pa.field(c, pa.int64(), False) for c in COUNTS])

    return append_column(documents, "text", StructField(name, kind, False), measure)


def features(counts: str) -> dict[str, Column]:
    """The ratios that rules put thresholds on, from a struct column of counts."""
    of = lambda top, below: F.col(f"{counts}.{top}") / F.greatest(F.col(f"{counts}.{below}"), F.lit(1))
    return {
        "words": F.col(f"{counts}.n_words").cast("double"),
        "word_length": of("word_chars", "n_words"),
        "symbols_per_word": of("n_symbols", "n_words"),
        "repeated_lines": of("n_dup_lines", "n_lines"),
        "repeated_words": of("n_repeat_words", "n_words"),
        "words_per_line": of("n_words", "n_lines"),
        "upper_case": of("n_upper", "word_chars"),
        "marks": of("n_marks", "word_chars"),
        "digits": of("n_digits", "word_chars"),
        "doubled_words": of("n_same_pairs", "n_words"),
        "marked_words": of("n_ending_marks", "n_words"),
    }


def base_failed(counts: str) -> Column:
    """Too short, or more than half of the words stand in a repeated three-word window."""
    n = F.col(f"{counts}.n_words")
    return (n < 50) | (100 * F.col(f"{counts}.n_repeat_words") > 50 * n)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value >= self.threshold if self.above else value <= self.threshold

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.feature] >= self.threshold if self.above else rows[self.feature] <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for condition in rule:
        out &= condition.holds(rows)
    return out


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, most: int, steps: int) -> Rule:
    """Add the threshold with the best information gain until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (bad[inside].any() and not bad[inside].all()):
        p, n = bad[inside].sum(), (~bad[inside]).sum()
        best, gain = None, 1e-9
        for name, values in rows.items():
            held = values[inside]
            for cut in np.unique(np.quantile(held[bad[inside]], np.linspace(0, 1, steps))):
                for above in (True, False):
                    hit = held >= cut if above else held <= cut
                    p1, n1 = (hit & bad[inside]).sum(), (hit & ~bad[inside]).sum()
                    if p1:
                        g = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))
                        if g > gain:
                            best, gain = Condition(name, above, float(cut)), g
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(rows)
    return rule


def _prune(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Drop last conditions while that doesn't lower (bad - good) / covered on rows it wasn't grown on."""
    def worth(part: Rule) -> float:
        hit = _covered(part, rows, len(bad))
        return (bad[hit].sum() - (~bad[hit]).sum()) / hit.sum() if hit.any() else -1.0

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=rule)


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.98, least: int = 5,
                most_conditions: int = 4, most_rules: int = 20, steps: int = 48, seed: int = 1) -> list[Rule]:
    """Sequential covering: rules that each reject bad rows which no earlier rule covers."""
    rows = {k: np.asarray(v, float) for k, v in rows.items()}
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    held_out = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    while len(rules) < most_rules and bad[left].sum() >= least:
        part = lambda mask: {k: v[mask] for k, v in rows.items()}
        grow, test = left & ~held_out, left & held_out
        rule = _grow(part(grow), bad[grow], most_conditions, steps)
        if not rule:
            break
        rule = _prune(rule, part(test), bad[test])
        hit = _covered(rule, rows, len(bad)) & left
        if hit.sum() < least or bad[hit].mean() < precision or (hit & test).any() and bad[hit & test].mean() < precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def first_rule(rules: list[Rule], counts: str) -> Column:
    """The number of the first rule that rejects a document, from 1; null if none does."""
    values = features(counts)
    out = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        holds = F.lit(True)
        for condition in rules[k - 1]:
            holds = holds & condition.column(values)
        out = F.when(holds, F.lit(k)).otherwise(out)
    return out


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn rules from at most ``sample_rows`` labelled documents that pass the base rule."""
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    measured = with_counts(documents.select("doc_id", "text").join(known, "doc_id"), "counts")
    rows = measured.where(~base_failed("counts")).select("quality", *[v.alias(k) for k, v in features("counts").items()]).toPandas()
    return learn_rules({k: rows[k].to_numpy() for k in features("counts")}, rows["quality"].to_numpy() == 0)


def judged(documents: DataFrame, rules: list[Rule], name: str = "quality") -> DataFrame:
    """Add a struct column ``name``: the counts, ``base_failed``, the rejecting ``rule`` and ``kept``."""
    counted = with_counts(documents, name)
    failed, rule = base_failed(name), first_rule(rules, name)
    return counted.withColumn(name, F.struct(f"{name}.*", failed.alias("base_failed"), rule.alias("rule"),
                                             (~failed & rule.isNull()).alias("kept")))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the learned rules keep, with their own columns."""
    name = unused_name(documents, "quality")
    return judged(documents, fit(documents, labels), name).where(f"{name}.kept").select(*[f"`{c}`" for c in documents.columns])


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document, under rules learned from the label table."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    rules = fit(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judged(documents, rules).select("doc_id", *[f"quality.{c}" for c in (*COUNTS[:5], "base_failed", "kept", "rule")])
