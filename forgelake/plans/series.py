"""The daily commit series that feeds the forecast.

The series has one row per committer day with commits (days without lines are
absent), so windows over the whole series run on at most one row per calendar
day: the unpartitioned lag window is bounded by the length of the history, not
by the data volume.  The heavy part, counting lines per day, is a partial
aggregation that never moves documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelake.functions.dates import day_from_text, epoch_seconds, weekday
from forgelake.functions.json import is_object, with_parsed
from forgelake.schemas import COMMITTER_DATE_DOC
from forgelake.sources.lines import commit_lines

LAGS = (1, 2, 7, 30)


def committer_days(lines: DataFrame) -> DataFrame:
    """The committer day of every line that has one: ``commit_date``."""
    p = F.col("p")
    day = day_from_text(p.getField("commit").getField("committer").getField("date"))
    return (with_parsed(lines.select("doc"), COMMITTER_DATE_DOC).select(F.when(is_object(p), day).alias("commit_date"))
            .where(F.col("commit_date").isNotNull()))


def daily_counts(lines: DataFrame) -> DataFrame:
    """Lines per committer day (first ten characters of ``commit.committer.date``).

    Every line counts, repeats and forks included: this is a count of lines.
    """
    return committer_days(lines).groupBy("commit_date").agg(F.count("*").alias("commit_count"))


def required_counts(lines: DataFrame, what: str) -> DataFrame:
    """``daily_counts`` of lines that hold at least one date; the search for one stops at the first."""
    require_rows(committer_days(lines), what)
    return daily_counts(lines)


def with_lags(series: DataFrame, value: str = "commit_count", order: str = "commit_date",
              partition: list[str] | None = None, lags=LAGS) -> DataFrame:
    """Add ``<value>_lagK``: the value K rows earlier (rows, not calendar days)."""
    w = (Window.partitionBy(*partition) if partition else Window.partitionBy()).orderBy(order)
    return series.select("*", *[F.lag(value, k).over(w).alias(f"{value}_lag{k}") for k in lags])


def features(series: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Lags, weekday (Monday 0) and epoch seconds of each day's midnight."""
    lagged = with_lags(series, partition=partition)
    keys = list(partition or [])
    return lagged.select(
        *keys, "commit_date", "commit_count", weekday("commit_date").cast("int").alias("dow"),
        *[f"commit_count_lag{k}" for k in LAGS], epoch_seconds("commit_date").alias("commit_epoch"))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    if df.isEmpty():
        raise ValueError(f"{what}: the input has no rows")
    return df


def holdout(features_df: DataFrame, test_fraction: float = 0.1, partition: list[str] | None = None) -> DataFrame:
    """Add ``split``: the last ``ceil(test_fraction * n)`` rows by date are 'test'."""
    keys = list(partition or [])
    w_all = Window.partitionBy(*keys) if keys else Window.partitionBy()
    w_desc = w_all.orderBy(F.desc("commit_date"))
    n = F.count("*").over(w_all)
    n_test = F.ceil(F.lit(test_fraction) * n - F.lit(1e-9))
    return features_df.withColumn("split", F.when(F.row_number().over(w_desc) <= n_test, "test").otherwise("train"))


def daily_commit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_counts(commit_lines(spark, tables_dir)).orderBy("commit_date")


def commit_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_lags(daily_counts(commit_lines(spark, tables_dir))).orderBy("commit_date")


def commit_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = required_counts(commit_lines(spark, tables_dir), "commit_features")
    return features(series).orderBy("commit_date")


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = commit_features(spark, tables_dir)
    return holdout(feats).select("commit_date", "split").orderBy("commit_date")
