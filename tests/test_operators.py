"""Operators checked against brute force: percentiles, exact splits, error summaries, sketches."""

import math
import random

import pytest

from forgelake.operators.forecast import error_percentiles
from forgelake.operators.stats import exact_percentiles
from forgelake.plans.raw_zone import seeded_split


def brute_quantile(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_percentiles_match_brute_force_with_a_hot_group(spark, seed):
    rng = random.Random(seed)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(600)]
    rows += [(f"g{i}", float(rng.randint(0, 9))) for i in range(40) for _ in range(rng.randint(1, 7))]
    rows += [("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: (r.n, r.p50, r.p90) for r in
           exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        n, p50, p90 = got[g]
        assert n == len(vals)
        assert p50 == pytest.approx(brute_quantile(vals, 0.5))
        assert p90 == pytest.approx(brute_quantile(vals, 0.9))


def test_exact_percentiles_without_groups(spark):
    df = spark.createDataFrame([(float(x),) for x in (8, 1, 4, 2)], "v double")
    row = exact_percentiles(df, [], "v", {"p10": 0.1, "p50": 0.5, "p90": 0.9}).first()
    assert (row.p10, row.p50, row.p90) == pytest.approx((1.3, 3.0, 6.8))


def test_error_percentiles_example(spark):
    df = spark.createDataFrame([(x,) for x in (1.0, -2.0, 4.0, 8.0, None)], "diff double")
    row = error_percentiles(df).first()
    assert (row.p10, row.p50, row.p90) == pytest.approx((1.3, 3.0, 6.8))


def test_error_percentiles_empty_is_null(spark):
    row = error_percentiles(spark.createDataFrame([], "diff double")).first()
    assert (row.p10, row.p50, row.p90) == (None, None, None)


@pytest.mark.parametrize("n,portion,train", [(11, 0.8, 8), (10, 0.7, 7), (1, 0.8, 0), (250, 0.8, 200), (100, 0.29, 29)])
def test_seeded_split_sizes(spark, n, portion, train):
    df = spark.createDataFrame([(f"row{i}",) for i in range(n)], "doc string")
    out = seeded_split(df, ["doc"], portion, seed=7).collect()
    assert len(out) == n
    assert sum(r.split == "train" for r in out) == train
    assert sorted(r.doc for r in out) == sorted(f"row{i}" for i in range(n))


def test_seeded_split_with_many_copies_is_exact_and_stable(spark):
    rows = [("same",)] * 57 + [(f"r{i}",) for i in range(43)]
    df = spark.createDataFrame(rows, "doc string").repartition(5)
    a = seeded_split(df, ["doc"], 0.8, seed=3)
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts == {"train": 80, "test": 20}
    b = seeded_split(df.repartition(3), ["doc"], 0.8, seed=3)
    key = lambda d: sorted((r.split, r.doc) for r in d.collect())
    assert key(a) == key(b)


def test_hll_estimates_are_exact_for_small_sets(spark):
    from forgelake.plans.commit_stats import hll_estimate
    df = spark.createDataFrame([(g, f"u{i}") for g in range(1, 120) for i in range(g) for _ in range(2)],
                               "g int, u string")
    got = {r.g: r.e for r in df.groupBy("g").agg(hll_estimate("u").alias("e")).collect()}
    assert all(got[g] == g for g in got)
