import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forgelake.llm import backoff_scoring as b
from forgelake.llm.words import slices
from tests.llm.samples import ODD_TEXTS, made_up_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def plain_scores(rows, prior):
    single, pairs, starts = Counter(), Counter(), 0
    for _, text, trained in rows:
        if trained:
            tokens = tokens_of(text)
            single.update(tokens)
            pairs.update(zip(["<start>"] + tokens[:-1], tokens))
            starts += 1
    n, v = sum(single.values()), len(single)
    out = []
    for doc_id, text, trained in rows:
        tokens, base, score = tokens_of(text), 0.0, 0.0
        for left, right in zip(["<start>"] + tokens[:-1], tokens):
            p = (single[right] + 1) / (n + v + 1)
            base += math.log10(p)
            before = starts if left == "<start>" else single[left]
            score += math.log10((pairs[left, right] + prior * p) / (before + prior))
        out.append((doc_id, not trained, len(tokens), sum(single[t] > 0 for t in tokens), n, base, score))
    return out


@pytest.mark.parametrize("block_bytes", [b.BLOCK_BYTES, 500])
def test_scores_equal_a_plain_model(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(b, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(b, "RANGE_KEYS", 300)
    texts = ODD_TEXTS + made_up_texts(80) + ["unseen words only here"]
    rows = [(i, t, i % 4 != 1) for i, t in enumerate(texts)] + [(7, "the A a", True), (7, "the A a", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trained boolean").repartition(3)
    got = sorted(tuple(r) for r in b.score(docs, prior=5.0).collect())
    want = sorted(plain_scores(rows, 5.0))
    assert [r[:5] for r in got] == [r[:5] for r in want]
    for g, w in zip(got, want):
        assert g[5:] == pytest.approx(w[5:], abs=1e-6)


def test_a_block_of_full_size_takes_little_memory():
    words = np.random.default_rng(5).integers(0, 100_000, b.BLOCK_BYTES // 6)
    texts = pa.array([" ".join(map(str, part)) for part in np.array_split(words, 1000)])
    _, _, piece = next(slices(texts, b.BLOCK_BYTES))
    tracemalloc.start()
    try:
        block = b.make_block([piece])
        _, counts = b.own_counts(block, np.ones(len(block.counts), bool))
        automaton, _ = b.build_automaton(block, counts.astype(np.int64), 10**8, 10**6)
        tracemalloc.reset_peak()
        automaton.walk(block.tokens, block.counts)
        b.build_automaton(block, counts.astype(np.int64), 10**8, 10**6)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 130e6


def test_small_batches_are_joined():
    batches = [pa.record_batch({"x": pa.array([k, k + 1], pa.int64())}) for k in range(5)]
    got = list(b.joined(iter(batches), 32))
    assert [g.num_rows for g in got] == [4, 4, 2]
    assert pa.Table.from_batches(got).equals(pa.Table.from_batches(batches))


def test_no_training_texts_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, trained boolean")
    (row,) = b.score(docs).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert b.score(docs.limit(0)).count() == 0


def test_the_model_beats_single_words_on_held_out_texts(spark, tables):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = b.language_scores(spark, tables).collect()
    assert len(rows) == len(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
