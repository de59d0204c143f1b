import random
import re
from collections import Counter

import numpy as np

from forgelake.llm import spelling as s
from tests.llm.samples import ODD_TEXTS

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def by_hand(texts, shortest=7):
    """The same table by comparing every word with all others."""
    n = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= shortest)
    n = {w: k for w, k in n.items() if k >= 2}
    near = {w: [x for x in n if one_apart(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 10 * n[w] else None for w, b in best.items()}
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return out


def variants_of(rng, word, letters):
    for _ in range(rng.randint(0, 6)):
        i = rng.randrange(len(word) + 1)
        yield rng.choice([word[:i] + rng.choice(letters) + word[i:], word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i + 1 :]])


def test_equals_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for _ in range(150):
        letters = rng.choice(["ab", "abcdefghéßÉÿ×"])
        word = "".join(rng.choice(letters) for _ in range(rng.randint(6, 15)))
        texts.append(" ".join([word] * rng.choice([2, 25, 300])))
        for other in variants_of(rng, word, letters):
            texts.append(f"{other.upper()},{other} " * rng.choice([1, 2, 30]))
    texts += ["stepwise " * 900 + "stepwises " * 60 + "stepwisest " * 4]
    texts += ["x" * 3000 + " " + "x" * 3000 + "-" + "x" * 2999 + "\n" + "x" * 2999]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, word int").repartition(4)
    got = {tuple(r) for r in s.spelling_variants(docs).collect()}
    want = by_hand(texts)
    assert len(want) > 200 and any(w[1] != w[2] for w in want if w[1]) and got == want


def test_large_groups_are_compared_in_slices(monkeypatch):
    monkeypatch.setattr(s, "SLICE_PAIRS", 700)
    monkeypatch.setattr(s, "SLICE_SETS", 3)
    rng = random.Random(4)
    words = sorted({"".join(rng.choice("abc") for _ in range(rng.choice([6, 7]))) for _ in range(900)})
    group = sorted(rng.choice([1, 1, 1, 2, 3]) for _ in words)
    a, b = s.near_rows(words, 6, np.array(group))
    want = {(i, j) for i, x in enumerate(words) for j, y in enumerate(words) if group[i] == group[j] and len(x) == 6 and one_apart(x, y) and (len(y) == 7 or i < j)}
    assert len(a) == len(want) > 500 and set(zip(a.tolist(), b.tolist())) == want


def test_no_documents(spark):
    assert s.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
