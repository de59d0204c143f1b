import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from forgelake.llm import quality_rules as q
from forgelake.llm.words import slices
from tests.llm.samples import ODD_TEXTS, made_up_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return [len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(hit)]


def test_counts_equal_a_plain_version():
    texts = ODD_TEXTS + made_up_texts(300)
    for most in (1 << 20, 200):
        got = np.concatenate([q.text_counts(t) for _, _, t in slices(pa.array(texts, pa.string()), most)])
        assert got[:, :5].tolist() == [plain_counts(t) for t in texts]


def test_rules_separate_a_conjunction():
    rng = np.random.default_rng(3)
    rows = {"a": rng.random(3000), "b": rng.random(3000), "c": rng.random(3000)}
    bad = (rows["a"] > 0.7) & (rows["b"] < 0.4) | (rows["c"] > 0.95)
    rules = q.learn_rules(rows, bad)
    test = {k: rng.random(2000) for k in rows}
    truth = (test["a"] > 0.7) & (test["b"] < 0.4) | (test["c"] > 0.95)
    found = np.any([q._covered(r, test, 2000) for r in rules], axis=0)
    assert (found == truth).mean() > 0.97


def test_no_labels_leave_the_base_rule(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (3, " ".join(f"w{i}" for i in range(80))), (3, "x " * 90)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None), (9, 0)], "doc_id long, quality int")
    rules = q.fit(docs, labels)
    assert rules == []
    got = [(r.doc_id, r.quality.kept) for r in q.judged(docs, rules).collect()]
    assert sorted(got) == [(1, False), (2, False), (3, False), (3, True)]
    assert q.judged(docs.limit(0), rules).count() == 0


def test_held_out_labels_and_columns_that_clash(spark):
    good = [" ".join(f"w{(i * j) % 97}x{j}" for j in range(70)) for i in range(1, 90)]
    junk = [" ".join(f"w{(i * j) % 97}x{j}$$$" for j in range(70)) for i in range(1, 90)]
    rows = [(i, t, int(i < len(good)), "x") for i, t in enumerate(good + junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, Quality string")
    labels = docs.select("doc_id", F.col("label").alias("quality")).where("doc_id % 3 > 0")
    kept = q.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(good)))
