"""Daily commit forecasting with MLlib.

The model regresses the daily commit count on ``commit_epoch``, lag 1, lag 2
and the weekday with gradient-boosted trees (``GBTRegressor``).  MLlib rejects
missing feature values, so a missing lag is filled with -1; real counts are at
least 1, so the trees can still tell "no earlier row" apart.  Squared-loss
boosting in MLlib applies twice the step size per tree, so a learning rate of
0.125 is ``stepSize=0.0625``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["commit_epoch", "commit_count_lag1", "commit_count_lag2", "dow"]
MISSING_LAG = -1.0


def model_input(df: DataFrame) -> DataFrame:
    """Feature columns as doubles with missing lags filled, plus ``label``."""
    return df.select(
        "*",
        *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING_LAG)).alias(f"__f_{c}") for c in FEATURES],
        F.col("commit_count").cast("double").alias("label"))


def forecaster(max_iter: int = 30, learning_rate: float = 0.125, max_depth: int = 5, seed: int = 42) -> Pipeline:
    assembler = VectorAssembler(inputCols=[f"__f_{c}" for c in FEATURES], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", predictionCol="prediction",
                       maxIter=max_iter, stepSize=learning_rate / 2, maxDepth=max_depth, maxBins=255,
                       minInstancesPerNode=20, seed=seed)
    return Pipeline(stages=[assembler, gbt])


def fit(train: DataFrame, **params) -> PipelineModel:
    if train.isEmpty():
        raise ValueError("train_forecaster: the input has no rows")
    return forecaster(**params).fit(model_input(train))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows one step ahead with their true lags; adds ``prediction``."""
    out = model.transform(model_input(rows))
    return out.drop("features", "label", *[f"__f_{c}" for c in FEATURES])


def prediction_rows(scored: DataFrame) -> DataFrame:
    """The prediction table: lags, weekday, value, prediction, diff and the day's midnight."""
    return scored.select(
        F.col("commit_count_lag1").cast("double").alias("commit_count_lag1"),
        F.col("commit_count_lag2").cast("double").alias("commit_count_lag2"),
        F.col("dow").cast("bigint").alias("dow"),
        F.col("commit_count").cast("bigint").alias("value"),
        F.col("prediction").cast("double").alias("prediction"),
        (F.col("commit_count").cast("double") - F.col("prediction")).alias("diff"),
        F.col("commit_date").cast("timestamp_ntz").alias("date"))


def error_percentiles(predictions: DataFrame) -> DataFrame:
    """p10, p50, p90 of ``abs(diff)``: exact, linear between ordered values; null when empty.

    The prediction table has one row per held-out day, so the exact aggregate
    is bounded by the length of the test period.
    """
    err = F.abs(F.col("diff"))
    q = F.percentile(err, F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)))
    return (predictions.where(F.col("diff").isNotNull()).agg(q.alias("q"))
            .select(F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")))


# -- one small model per repository -------------------------------------------------

def fit_and_score_group(pdf):
    """Ridge regression per repository on the same features (numpy), scored on its test rows.

    Runs inside ``applyInPandas``: one call per repository, whose rows are at
    most one per calendar day of its history.
    """
    import numpy as np
    import pandas as pd

    cols = FEATURES
    x = pdf[cols].astype("float64").fillna(MISSING_LAG).to_numpy()
    y = pdf["commit_count"].astype("float64").to_numpy()
    train = (pdf["split"] == "train").to_numpy()
    mu, sd = x[train].mean(axis=0), x[train].std(axis=0)
    sd[sd == 0] = 1.0
    z = (x - mu) / sd
    z = np.hstack([np.ones((len(z), 1)), z])
    a = z[train].T @ z[train] + 1e-3 * np.eye(z.shape[1])
    beta = np.linalg.solve(a, z[train].T @ y[train])
    pred = z @ beta
    test = ~train
    return pd.DataFrame({
        "repo": pdf["repo"].to_numpy()[test],
        "date": pdf["commit_date"].to_numpy()[test],
        "value": pdf["commit_count"].astype("int64").to_numpy()[test],
        "prediction": pred[test],
        "diff": y[test] - pred[test],
    })


PER_REPO_SCHEMA = "repo string, date date, value bigint, prediction double, diff double"
