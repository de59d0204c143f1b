"""Line tables: one raw JSON document per row with the file it went to and when.

``commit_lines``, ``issue_lines`` and ``repo_lines`` share the schema
``(path string, written_at timestamp, doc string)``; ``repo_list`` holds the
repository list file, one ``line`` per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

KINDS = {"commit": "commit_lines", "issue": "issue_lines", "repository": "repo_lines"}
FOLDERS = {"commit": "commits", "issue": "issues", "repository": "repositories"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def commit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "commit_lines")


def issue_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "issue_lines")


def repo_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "repo_lines")


def repo_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "repo_list")
