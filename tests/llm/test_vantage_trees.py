import numpy as np
import pytest

from forgelake.llm import vantage_trees as v


def clustered(n, size=16, seed=5):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(40, size))[rng.integers(0, 40, n)] + 0.3 * rng.normal(size=(n, size))


def by_hand(rows, queries, k):
    """The k nearest of ``rows`` (id, vector) to each query, by comparing it with all."""
    out = {}
    for query, a in queries:
        a = np.array(a, float)
        cosines = [(-float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), i) for i, b in rows if i != query and len(b) == len(a)]
        out[query] = sorted((round(c, 12), i) for c, i in cosines)[:k]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((round(-r.score, 12), r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_a_factor_of_one_is_exact_and_larger_ones_read_fewer_leaves(monkeypatch):
    points = v.unit(clustered(6080))
    points, queries = points[80:], points[:80]
    tree, read = v.Tree(points), {}
    assert sorted(tree.order) == list(range(6000)) and tree.depth > 3
    true = np.sort(queries @ points.T, axis=1)[:, :-6:-1]
    for factor in (1, 1.5, 3):
        calls = []
        monkeypatch.setattr(v, "distance", lambda c, f=np.sqrt: (calls.append(np.size(c)), f(np.maximum(2 - 2 * c, 0)))[1])
        _, cosine = tree.search(queries, 5, factor)
        read[factor] = sum(calls)
        recall = (np.sort(cosine, axis=1)[:, ::-1] >= true[:, -1:] - 1e-12).mean()
        assert recall == 1 if factor == 1 else recall > 0.9
    assert read[1] > read[1.5] > read[3]


def test_equals_a_comparison_with_all_rows(spark):
    points = clustered(900)
    points[100:400] = points[50] * 4  # a large group of equal vectors
    rows = [(int(i), p.tolist()) for i, p in enumerate(points)] + [(1000, [1.0, 2.0]), (1001, [2.0, 4.0]), (1050, [0.0, 5e-150])]
    odd = [(None, [1.0] * 16), (2000, None), (2050, [0.0] * 16), (2100, [float("nan")] + [1.0] * 15), (2150, [float("inf")] * 16),
           (2200, [None] + [1.0] * 15), (2250, []), (50, points[50].tolist())]
    df = spark.createDataFrame([(i, p, "kept out") for i, p in rows + odd], "vec_id long, embedding array<double>, rank string").repartition(3)
    queries = [r for r in rows if r[0] % 50 == 0]
    got = found(v.nearest(df, df.where("vec_id % 50 = 0")))
    assert got == by_hand(rows, queries, 5)
    assert len(got[1000]) == 2


def test_few_rows(spark):
    one = spark.createDataFrame([(0, [1.0, 0.0])], "vec_id long, embedding array<float>")
    assert v.nearest(one, one).count() == 0
    assert v.nearest(one.limit(0), one).count() == 0 and v.nearest(one, one.limit(0)).count() == 0
    two = one.unionByName(spark.createDataFrame([(1, [1.0, 1.0])], one.schema))
    (row,) = v.nearest(two, one).collect()
    assert (row.vec_id, row["rank"]) == (1, 1) and row.score == pytest.approx(0.5**0.5)
