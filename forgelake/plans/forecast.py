"""Forecast jobs: fit, score, evaluate and reload the daily commit forecaster."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.operators.forecast import (
    FEATURES, MISSING_LAG, PER_REPO_SCHEMA, error_percentiles, fit, fit_and_score_group, predict, prediction_rows,
)
from forgelake.plans.commit_stats import daily_repo_commit_counts
from forgelake.plans.series import features, holdout, required_counts
from forgelake.session import new_run_dir, ship_package
from forgelake.sinks.files import replace_on_success
from forgelake.sources.lines import commit_lines

#: Boosting rounds by default; each round is a few Spark jobs, so rounds dominate the fit time.
MAX_ITER = 30


def split_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = required_counts(commit_lines(spark, tables_dir), "commit_features")
    return holdout(features(series))


def train(spark: SparkSession, tables_dir: str, model_path: str | None = None,
          max_iter: int = MAX_ITER) -> tuple[PipelineModel, DataFrame, str]:
    """Fit on the 'train' days and save the model; returns (model, split features, path)."""
    data = split_features(spark, tables_dir).cache()
    model = fit(data.where(F.col("split") == "train"), max_iter=max_iter)
    path = model_path or f"{new_run_dir(spark, 'forecast')}/model"
    model.write().save(path)
    return model, data, path


def train_forecaster(spark: SparkSession, tables_dir: str, max_iter: int = MAX_ITER) -> DataFrame:
    """Fit and save the forecaster; report the rows per split."""
    _, data, _ = train(spark, tables_dir, max_iter=max_iter)
    return data.agg(F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
                    F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"))


def forecast(spark: SparkSession, tables_dir: str, table_path: str | None = None,
             max_iter: int = MAX_ITER) -> DataFrame:
    """Score the held-out days and replace the stored prediction table with the result."""
    model, data, path = train(spark, tables_dir, max_iter=max_iter)
    rows = prediction_rows(predict(model, data.where(F.col("split") == "test")))
    target = table_path or path.rsplit("/", 1)[0] + "/prediction"
    replace_on_success(spark, rows.write, target, "parquet")
    return spark.read.parquet(target)


def forecast_daily_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast(spark, tables_dir)


def forecast_error_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_percentiles(forecast(spark, tables_dir))


def save_and_reload_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the fitted model and of the model loaded back from its saved path."""
    model, data, path = train(spark, tables_dir)
    test = data.where(F.col("split") == "test")
    reloaded = PipelineModel.load(path)
    a = predict(model, test).select(F.col("commit_date").cast("timestamp_ntz").alias("date"), "prediction")
    b = predict(reloaded, test).select(F.col("commit_date").cast("timestamp_ntz").alias("date"),
                                       F.col("prediction").alias("reloaded_prediction"))
    return a.join(b, "date")


def naive_lag1_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline: each held-out day predicted as the previous series row's count."""
    test = split_features(spark, tables_dir).where(F.col("split") == "test")
    return prediction_rows(test.withColumn("prediction", F.col("commit_count_lag1").cast("double")))


def naive_lag1_error_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_percentiles(naive_lag1_forecast(spark, tables_dir))


def forecast_next_week(spark: SparkSession, tables_dir: str, days: int = 7, max_iter: int = MAX_ITER) -> DataFrame:
    """The days after the collected history, each predicted from the ones before it.

    The forecaster is fitted on the whole series.  From the second day on, the lags are
    predictions, so days are predicted one after the other, on the model itself.
    """
    series = features(required_counts(commit_lines(spark, tables_dir), "forecast_next_week")).persist()
    regression = fit(series, max_iter=max_iter).stages[-1]
    known = series.orderBy(F.desc("commit_date")).limit(2).collect()
    series.unpersist()
    counts, rows = [float(r.commit_count) for r in known], []
    for k in range(1, days + 1):
        day = known[0].commit_date + dt.timedelta(days=k)
        lag1, lag2 = [*counts, None][:2]
        values = {"commit_epoch": (day - dt.date(1970, 1, 1)).days * 86400, "commit_count_lag1": lag1, "commit_count_lag2": lag2, "dow": day.weekday()}
        predicted = regression.predict(Vectors.dense([MISSING_LAG if values[f] is None else values[f] for f in FEATURES]))
        rows.append((day, day.weekday(), lag1, lag2, predicted))
        counts.insert(0, predicted)
    return spark.createDataFrame(rows, "date date, dow int, commit_count_lag1 double, commit_count_lag2 double, prediction double")


def per_repo_forecast(spark: SparkSession, tables_dir: str, min_rows: int = 60) -> DataFrame:
    """One ridge forecaster per repository with at least ``min_rows`` days of history.

    Series, lags and the hold-out are computed per repository with windows
    partitioned by repository (each bounded by the days of history); the fits
    run in parallel, one ``applyInPandas`` group per repository.
    """
    ship_package(spark)
    series = daily_repo_commit_counts(spark, tables_dir).withColumnRenamed("commits", "commit_count")
    feats = holdout(features(series, partition=["repo"]), partition=["repo"])
    sizes = feats.groupBy("repo").agg(F.count("*").alias("__n")).where(F.col("__n") >= min_rows)
    eligible = feats.join(sizes.select("repo"), "repo", "left_semi")
    return eligible.groupBy("repo").applyInPandas(fit_and_score_group, PER_REPO_SCHEMA)
