import re
from collections import Counter

import pytest

from forgelake.llm import mixing as m
from tests.llm.samples import ODD_TEXTS, made_up_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def size(text):
    return len(WORD.findall(text or ""))


def test_shares_follow_weights_below_their_caps():
    assert m.share_out([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert m.share_out([10, 990], [1, 1]) == [30, 970]
    got = m.share_out([1, 50, 949], [1, 2, 3])
    assert got == pytest.approx([3, 150, 847])
    assert m.share_out([0, 5], [1, 1]) == [0, 5]
    assert m.share_out([], []) == []


def test_budgets_are_met_exactly_and_runs_agree(spark, monkeypatch):
    monkeypatch.setattr(m, "RANGE_ROWS", 20)
    texts = ODD_TEXTS + made_up_texts(250)
    source = lambda i: "big" if i % 3 else [None, "é", "a", "tiny"][i // 3 % 4]
    rows = [(i, t, source(i), "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, Mix string").repartition(5)
    got = m.take_words(docs, extra="taken").collect()
    held, taken, target = Counter(), Counter(), {}
    for r in got:
        assert r.taken.size == size(texts[r.doc_id]) and 0 <= r.taken.taken <= 3 * r.taken.size
        held[r.source] += r.taken.size
        taken[r.source] += r.taken.taken
        target[r.source] = r.taken.target
    names = ["a", "big", "tiny", "é", None]
    assert [target[s] for s in names] == pytest.approx(m.share_out([held[s] for s in names], [1, 2, 3, 1, 2]))
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)
    again = m.take_words(docs.repartition(2), extra="taken").collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in got}

    mix = m.mixed_documents(docs)
    copies = mix.collect()
    assert mix.columns == docs.columns
    words = Counter()
    for r in copies:
        words[r.doc_id] += size(r.text)
        assert texts[r.doc_id].startswith(r.text)
    assert words == Counter({r.doc_id: r.taken.taken for r in got if r.taken.taken})


def test_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", "s")] * 4 + [(None, "d", "s")], "doc_id long, text string, source string")
    assert sum(r.mix.taken for r in m.take_words(docs).collect()) == 13
    assert m.take_words(docs.limit(0)).count() == 0 and m.mixed_documents(docs.limit(0)).count() == 0
