import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from forgelake.llm import jaccard_join as j
from forgelake.llm.components import components
from tests.llm.samples import ODD_TEXTS, made_up_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_components(ids, links):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def plain_sets(texts, n):
    out = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    return out


def edited_copies(rng, text, n, most):
    words = text.split()
    for _ in range(n):
        copy = list(words)
        for _ in range(rng.randint(0, most)):
            copy[rng.randrange(len(copy))] = f"new{rng.randint(0, 999)}"
        yield " ".join(copy)


def test_components_equal_a_plain_union_find(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 160)]
    links = chain + [(rng.randrange(90), rng.randrange(90)) for _ in range(50)] + [(500, i) for i in range(501, 600)] + [(7, 7), (None, 3)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == plain_components({i for x in real for i in x}, real)


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_equal_to_all_pairs(spark, monkeypatch, n, percent):
    monkeypatch.setattr(j, "RING_MEMBERS", 6)
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = ODD_TEXTS + made_up_texts(60, vocabulary=6)
    for size, count, most in ((60, 40, 3), (150, 40, 6), (400, 25, 16), (30, 12, 1)):
        texts += edited_copies(rng, " ".join(rng.choice(vocabulary) for _ in range(size)), count, most)
    texts += ["common words at the start " + " ".join(rng.choice(vocabulary) for _ in range(40)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    sets = plain_sets(texts, n)
    links = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in j.near_duplicates(docs, n, percent).collect()}
    want = plain_components(range(len(texts)), links)
    assert got == {i: (len(sets[i]), want[i]) for i in range(len(texts))}


def test_copies_that_are_not_similar_to_each_other_are_not_all_compared(spark, monkeypatch):
    rng, compared, similar_pairs = random.Random(8), [], j.similar_pairs

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar_pairs(pairs, *rest)

    monkeypatch.setattr(j, "similar_pairs", counted)
    original, texts = [f"w{i}" for i in range(150)], []
    for k in range(300):  # five of 150 words are others: 82 % alike to the original, less to each other
        copy = list(original)
        for at in rng.sample(range(2, 148, 4), 5):
            copy[at] = f"new{k}at{at}"
        texts.append(" ".join(copy))
    twin = texts[7].replace("w0 ", "other ")  # similar to one copy, but not to the original
    docs = spark.createDataFrame(list(enumerate([" ".join(original), *texts, twin])), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in j.near_duplicates(docs, 3, 90).collect()}
    assert got == {**{i: i for i in range(301)}, 301: 8}
    assert sum(compared) < 10 * len(texts)


def test_near_copies_with_very_many_shingles_in_a_cell(spark, monkeypatch):
    monkeypatch.setattr(j, "CELLS", 1)
    words = [f"w{i}" for i in range(80_000)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words, "more"]))], "doc_id long, text string")
    assert {r.component_id for r in j.near_duplicates(docs, 3, 90).collect()} == {1}


def test_texts_are_sent_and_cut_up_in_small_parts(spark, monkeypatch):
    key, seen, similar_pairs = "spark.sql.execution.arrow.maxRecordsPerBatch", [], j.similar_pairs
    before = spark.conf.get(key)

    def watched(*args):
        seen.append(int(spark.conf.get(key)))
        return similar_pairs(*args)

    monkeypatch.setattr(j, "similar_pairs", watched)
    docs = spark.createDataFrame([(k, f"a b c d e f g h i j k l m n o p q r s t u v w x y {k}") for k in range(3)], "doc_id long, text string")
    assert {r.component_id for r in j.near_duplicates(docs).collect()} == {0}
    assert seen and max(seen) <= 1000 and spark.conf.get(key) == before

    column = pa.array(["some words of a text " * 200] * 1000)
    tracemalloc.start()
    try:
        for text in j._small_slices(column):
            j._sets(text, 5)
        assert tracemalloc.get_traced_memory()[1] < 24 << 20
    finally:
        tracemalloc.stop()


def test_odd_rows_and_columns(spark):
    rows = [(1, "a b c", 1), (2, "A b  c", 2), (2, "x y z", 3), (None, "a b c", 4), (5, None, 5), (6, "X y z", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Component_ID int")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in j.near_duplicates(docs, 5, 80).collect())
    assert got == [(0, 1, None), (1, 1, 1), (2, 1, 1), (2, 1, 1), (5, 0, 5), (6, 1, 1)]
    left = j.one_of_each(docs)
    assert left.columns == docs.columns and sorted(r.Component_ID for r in left.collect()) == [1, 4, 5]
    assert j.near_duplicates(docs.limit(0)).count() == 0
