import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from forgelake.llm import decontaminate as d
from tests.llm.samples import ODD_TEXTS, made_up_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_matches(text, items, window=10):
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        item = words_of(item)
        size = min(window, len(item))
        grams = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        at = [i for i in range(len(words) - size + 1) if tuple(words[i:i + size]) in grams] if size else []
        hit.update(i + k for i in at for k in range(size))
        if at:
            names.add(str(name))
    return len(words), len(hit), sorted(names)


def planted():
    texts = ODD_TEXTS + made_up_texts(150, vocabulary=9)
    long = " ".join(f"word{i}" for i in range(60))
    texts += [f"Before, {long.upper()} after", long[:150], "q " + long[40:200] + " w " + long[40:200], "the " * 50]
    items = [(1, long), (2, texts[40]), (3, "a b"), (3, "the " * 12), (4, None), (5, "?!"), (6, texts[60]), (7, long[30:260]), (None, "x Y")]
    return texts, items


def test_matches_equal_a_plain_version(spark):
    texts, items = planted()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    for words in (d.BLOCK_WORDS, 100):
        got = {r.doc_id: r.match for r in d.with_matches(docs, bench, block_words=words).collect()}
        for k, text in enumerate(texts):
            n, hit, names = plain_matches(text, [("" if i is None else i, t) for i, t in items])
            m = got[k]
            assert (m.n_words, sum(x.end - x.start for x in m.hits), sorted(m["items"])) == (n, hit, names), text


def test_longest_match_and_place():
    items = d.index_items(["a", "b"], ["one two three four five six seven eight nine ten eleven twelve", "z"])
    import pyarrow as pa
    text = "x one two three four five six seven eight nine ten eleven q z"
    (m,) = d._matches(pa.array([text]), items).to_pylist()
    assert (m["longest"], m["longest_at"], m["longest_item"]) == (11, 1, "a")
    assert m["items"] == ["a", "b"]


def test_suffix_array_orders_suffixes():
    words = np.random.default_rng(1).integers(0, 4, 400)
    array = d.suffix_array(words, 400)
    cut = lambda i: words[i:].tolist()[: (words[i:].tolist() + [0]).index(0)]
    suffixes = [cut(i) for i in array]
    assert suffixes == sorted(suffixes) and len(array) == (words > 0).sum()


def test_clean_documents_keep_their_columns(spark):
    long = " ".join(f"word{i}" for i in range(12))
    docs = spark.createDataFrame([(1, long, "m"), (2, None, None), (2, None, None), (3, "fine", "m")], "doc_id long, text string, Match string")
    bench = spark.createDataFrame([(1, long)], "item_id long, text string")
    left = d.clean_documents(docs, bench)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 2, 3]
    assert d.clean_documents(docs, bench.limit(0)).count() == 4
    assert d.clean_documents(docs.limit(0), bench).count() == 0


def test_digest_over_tables(spark, tables):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    got = {r.doc_id: r for r in d.benchmark_matches(spark, tables).collect()}
    assert got.keys() == texts.keys() and any(r.contaminated for r in got.values())
    for k, text in texts.items():
        n, hit, names = plain_matches(text, items)
        assert (got[k].n_words, got[k].n_hit, got[k].n_items) == (n, hit, len(names))
        assert got[k].items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
