"""Finding secrets in text: fixed patterns, and character Markov models for the rest.

Known formats (assigned passwords and tokens, access keys, long hexadecimal strings)
are found by pattern.  Any other long run of key characters is scored by two
first-order Markov models, one of random strings and one of ordinary identifiers;
a run is reported when the log-likelihood ratio says random.  Both models are
counted from labelled strings: the random one from known secrets and from generated
keys of all usual alphabets, the ordinary one from the words of the texts, usual
identifiers, and such names joined as paths, constants and camel-case names are.  How high the ratio must be follows from the scores of keys that the models
have not seen.

Most texts hold no run long enough to matter: numpy finds the rows that do, and only
those are read by the patterns.

Defined results: a null text is empty and has no spans; without labelled strings of a
kind its model is uniform; repeated rows give repeated results; an empty table, none.
"""

from __future__ import annotations

import random
import re
import string
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from forgelake.llm.words import append_column, map_batches, slices, split_words, text_of

KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
ASSIGNED_LENGTH, ACCESS_LENGTH, HEX_LENGTH = 6, 20, 24

#: Runs of this alphabet are scored, from this length on.
SYMBOLS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
RUN = re.compile(r"[A-Za-z0-9+/_=-]+")
RUN_LENGTH = 20

#: Ordinary strings that the models learn from.
WORDY = re.compile(r"[A-Za-z0-9+/_=-]{8,}")

#: Natural logarithm of how much likelier a run must be as a random string, at most.
RATIO = 20.0

#: Share of the shortest keys of an alphabet that may be missed.
MISSED = 0.01

#: What keys are usually made of.
ALPHABETS = (
    "0123456789abcdef", "0123456789ABCDEF", string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters,
    string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits, string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_",
)

#: Generated keys of each alphabet.
KEYS = 400

#: How often each usual identifier counts beside the words of the texts.
IDENTIFIER_WEIGHT = 100

#: Names joined in each usual way, and how often each counts.
NAMES, NAME_WEIGHT = 4000, 10

#: Weight, in observed pairs, of a symbol's overall frequency in its frequency after another one.
PRIOR = 10.0

#: Documents from which the strings that train the models are drawn, at most about.
SAMPLE_ROWS = 10_000

_CODES = np.full(256, len(SYMBOLS), np.int64)
_CODES[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(len(SYMBOLS))
_HELD = np.zeros(256, np.uint64)
_HELD[np.frombuffer((SYMBOLS + ".").encode(), np.uint8)] = 1
_SIGNS = np.isin(np.arange(256), np.frombuffer(b":=", np.uint8))

SPANS = ArrayType(StructType([StructField("start", LongType(), False), StructField("end", LongType(), False),
                              StructField("kind", StringType(), False)]), False)


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the fixed patterns, leftmost first and not overlapping within a kind."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text) if len(m[0]) >= HEX_LENGTH]


@dataclass
class Models:
    """Log-probabilities of each symbol after each other one; the last row is the start of a string.

    Runs with a ratio above ``limit`` count as random.
    """

    random: np.ndarray
    ordinary: np.ndarray
    limit: float = RATIO

    def ratio(self, run: str) -> float:
        codes = _CODES[np.frombuffer(run.encode(), np.uint8)]
        before = np.concatenate(([len(SYMBOLS)], codes[:-1]))
        return float((self.random[before, codes] - self.ordinary[before, codes]).sum())


def fit(labelled: DataFrame) -> Models:
    """Count both models from strings: columns ``value`` and ``secret``.  Only sums of symbol pairs are gathered."""
    n = len(SYMBOLS)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.filter(pc.and_(batch.column(0).is_valid(), batch.column(1).is_valid()))
        text = text_of(batch.column(0))
        codes = _CODES[text.data]
        before = np.concatenate(([n], codes[:-1]))
        before[text.offsets[:-1][np.diff(text.offsets) > 0]] = n
        secret = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64), np.diff(text.offsets))
        held = (codes < n) & (before <= n)
        totals = np.bincount(((secret * (n + 1) + before) * n + codes)[held], minlength=2 * (n + 1) * n)
        at = np.flatnonzero(totals)
        return pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["pair", "n"])

    pairs = map_batches(labelled.select("value", "secret"), count, "pair long, n long")
    totals = np.zeros((2, n + 1, n))
    for r in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        totals.ravel()[r.pair] = r.n
    single = (totals.sum(axis=1) + 0.5) / (totals.sum(axis=(1, 2)) + 0.5 * n)[:, None]
    ordinary, random = np.log((totals + PRIOR * single[:, None]) / (totals.sum(axis=2, keepdims=True) + PRIOR))
    return Models(random, ordinary)


def labelled_strings(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Strings of known secrets, and the other words of the same texts, from about ``sample_rows`` documents.

    The documents are chosen by a hash of their id.
    """
    share = min(1.0, sample_rows / max(documents.count(), 1))
    chosen = documents.where(F.abs(F.xxhash64("doc_id") % 1_000_000) < share * 1_000_000)

    def strings(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, secret = [], []
        for text in batch.column(0).to_pylist():
            text, rest, at = text or "", [], 0
            for start, end, kind in sorted(known_spans(text)):
                values.append(ASSIGN.match(text, start)[2] if kind == "assign" else text[start:end])
                secret.append(True)
                rest.append(text[at:start])
                at = max(at, end)
            words = WORDY.findall(" ".join([*rest, text[at:]]))
            values += words
            secret += [False] * len(words)
        return pa.RecordBatch.from_arrays([pa.array(values, pa.string()), pa.array(secret, pa.bool_())], ["value", "secret"])

    return map_batches(chosen.select("text"), strings, "value string, secret boolean")


def generated_keys(n: int = KEYS, seed: int = 1) -> list[str]:
    """Random strings of 20 to 44 characters, ``n`` of each usual alphabet; the same ones for the same seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(a, k=rng.randint(RUN_LENGTH, 44))) for a in ALPHABETS for _ in range(n)]


def usual_identifiers() -> list[str]:
    """Names from the libraries in use and ruled lines: ordinary runs that a corpus of prose may lack."""
    names = {n for m in (np, pd, pd.DataFrame, pa, pc, F, DataFrame, SparkSession) for n in dir(m) if not n.startswith("_")}
    return sorted(names) + [c * 40 for c in "+/_=-"]


def joined_names(n: int = NAMES, seed: int = 1) -> list[str]:
    """Words of the usual identifiers, joined at random: ``n`` paths, constants, camel-case names and so on of each form."""
    rng, out = random.Random(seed), []
    words = sorted({w.lower() for name in usual_identifiers() for w in re.findall("[A-Z]?[a-z]+", name) if len(w) > 1})
    for _ in range(n):
        part = rng.choices(words, k=rng.randint(2, 6))
        title = [w.title() for w in part]
        path = "/".join(part)
        out += [path, f"/{path}", f"{path}/{rng.randint(1, 2030)}/{part[0]}", "_".join(part), "_".join(part).upper(),
                "-".join(part), "-".join(title), part[0] + "".join(title[1:]), "".join(title)]
    return out


def held_out_limit(models: Models) -> float:
    """The highest ratio, up to ``RATIO``, that enough keys of every alphabet exceed at the shortest length.

    The keys are others than those that the models learned from.
    """
    rng = random.Random(2)
    scores = [[models.ratio("".join(rng.choices(a, k=RUN_LENGTH))) for _ in range(KEYS)] for a in ALPHABETS]
    return min(RATIO, float(np.quantile(scores, MISSED, axis=1).min()))


def trained(documents: DataFrame) -> Models:
    """Models for these documents, with the limit that held-out keys give."""
    known = [(k, True, 1) for k in generated_keys()] + [(k, False, IDENTIFIER_WEIGHT) for k in usual_identifiers()]
    known += [(k, False, NAME_WEIGHT) for k in joined_names()]
    known = documents.sparkSession.createDataFrame(known, "value string, secret boolean, times int").select(
        "value", "secret", F.explode(F.sequence(F.lit(1), "times"))).select("value", "secret")
    models = fit(labelled_strings(documents).unionByName(known))
    return replace(models, limit=held_out_limit(models))


def find_spans(text: str, models: Models, ratio: float | None = None) -> list[tuple[int, int, str]]:
    """All spans by start, then kind as listed in ``KINDS``; random runs only outside known spans."""
    found = known_spans(text)
    taken, k, reach = sorted(found), 0, 0
    for m in RUN.finditer(text):
        while k < len(taken) and taken[k][0] < m.end():
            reach, k = max(reach, taken[k][1]), k + 1
        if m.end() - m.start() >= RUN_LENGTH and reach <= m.start():
            if models.ratio(m[0]) > (models.limit if ratio is None else ratio):
                found.append((*m.span(), "random"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def with_secrets(documents: DataFrame, models: Models, name: str = "secrets", ratio: float | None = None) -> DataFrame:
    """Add an array column ``name`` of (start, end, kind), counted in code points, end exclusive."""
    sent = documents.sparkSession.sparkContext.broadcast(models)

    def scan(column: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for first, end, text in slices(column):
            runs = split_words(text, _HELD)
            long = runs.row_of()[runs.ends - runs.starts >= min(RUN_LENGTH, ACCESS_LENGTH, HEX_LENGTH)]
            flagged = text.per_row(_SIGNS[text.data]) > 0
            flagged[long] = True
            rows: list[list[dict]] = [[] for _ in range(end - first)]
            for k in np.flatnonzero(flagged).tolist():
                spans = find_spans(column[first + k].as_py(), sent.value, ratio)
                rows[k] = [{"start": a, "end": b, "kind": kind} for a, b, kind in spans]
            out += rows
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])))

    return append_column(documents, "text", StructField(name, SPANS, False), scan)


def masked(documents: DataFrame, models: Models, mask: str = "[secret]") -> DataFrame:
    """The documents with each secret, overlapping spans joined, replaced by ``mask``."""
    sent = documents.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            out, at = [], 0
            for start, end, _ in find_spans(text or "", sent.value):
                if start >= at:
                    out += [text[at:start], mask]
                at = max(at, end)
            return text if not at else "".join([*out, text[at:]])

        return texts.map(one, na_action="ignore")

    return documents.withColumn("text", hide("text"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document, with models trained on the documents."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = with_secrets(documents, trained(documents))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(listed(F.filter("secrets", lambda x: x["kind"] != "random")), 256).alias("base_sha256"), listed("secrets").alias("spans"),
        count("random").alias("n_random"))
