"""The seeded split on made-up rows."""

import pytest

from forgelake.plans.raw_zone import seeded_split


@pytest.mark.parametrize("portion", [0, 0.1, 0.5, 0.8, 1])
def test_sizes_are_exact_and_runs_agree(spark, portion):
    rows = [(f"doc {k}", k) for k in range(300)] + [("copied", None)] * 500
    df = spark.createDataFrame(rows, "doc string, n int")
    got = sorted(map(tuple, seeded_split(df.repartition(5), ["doc"], portion, 7).collect()), key=str)
    assert sum(r[0] == "train" for r in got) == int(portion * 800)
    assert sorted((r[1:] for r in got), key=str) == sorted(rows, key=str)
    assert got == sorted(map(tuple, seeded_split(df.repartition(2), ["doc"], portion, 7).collect()), key=str)
    if portion == 0.5:
        assert got != sorted(map(tuple, seeded_split(df, ["doc"], portion, 8).collect()), key=str)


def test_rows_are_labelled_without_a_shuffle(spark):
    df = spark.range(1000).selectExpr("cast(id as string) as doc")
    plan = seeded_split(df, ["doc"], 0.5, 1)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1  # the copies of the one row at the cut


def test_no_rows(spark):
    assert seeded_split(spark.createDataFrame([], "doc string"), ["doc"], 0.5, 1).count() == 0
