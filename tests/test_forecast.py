"""Forecast jobs: split sizes, prediction-table laws, error percentiles and model reload."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgelake.plans import forecast, series


@pytest.fixture(scope="module")
def sf0001():
    from tests.conftest import data_root
    return os.path.join(data_root(), "sf0.001")


def test_train_rows_and_predictions(spark, sf0001):
    n = series.daily_commit_counts(spark, sf0001).count()
    counts = forecast.train_forecaster(spark, sf0001, max_iter=5).first()
    assert counts.test_rows == math.ceil(n / 10) and counts.train_rows + counts.test_rows == n
    rows = forecast.forecast(spark, sf0001, max_iter=5).collect()
    assert len(rows) == counts.test_rows
    for r in rows:
        assert math.isfinite(r.prediction)
        assert r.diff == r.value - r.prediction


def test_error_percentiles_follow_prediction_rows(spark, sf0001):
    pred = forecast.forecast(spark, sf0001, max_iter=5)
    from forgelake.operators.forecast import error_percentiles
    got = error_percentiles(pred).first()
    errs = np.abs(np.array([r.diff for r in pred.collect()]))
    assert (got.p10, got.p50, got.p90) == pytest.approx(tuple(np.percentile(errs, [10, 50, 90])), abs=1e-9)


def test_reloaded_model_predicts_the_same(spark, sf0001):
    rows = forecast.save_and_reload_forecaster(spark, sf0001).collect()
    assert rows and all(r.prediction == r.reloaded_prediction for r in rows)


def test_naive_baseline_uses_previous_row(spark, sf0001):
    rows = forecast.naive_lag1_forecast(spark, sf0001).collect()
    assert all(r.prediction == r.commit_count_lag1 for r in rows)


def test_per_repo_forecast_holds_out_each_series_tail(spark, sf001):
    out = forecast.per_repo_forecast(spark, sf001)
    from forgelake.plans.commit_stats import daily_repo_commit_counts
    sizes = {r.repo: r["count"] for r in daily_repo_commit_counts(spark, sf001).groupBy("repo").count().collect()}
    got = {r.repo: r["count"] for r in out.groupBy("repo").count().collect()}
    assert got == {repo: math.ceil(n / 10) for repo, n in sizes.items() if n >= 60}
    assert out.where(~F.isnan("prediction") & (F.col("diff") == F.col("value") - F.col("prediction"))).count() == out.count()
