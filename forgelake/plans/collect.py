"""Collection jobs: fetch from the forge's REST API and land documents in the raw zone.

The repository list is small (one line per repository to collect), so its
keys become the source's partition list; the documents themselves are fetched
on executors and stored at once, as every Spark action would fetch again.
Repositories that the API doesn't know are listed beside the zone.  Synthetic
open revisions of closed issues are added at load time, not here, so the raw
zone holds only fetched documents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.operators.repos import repo_list_keys
from forgelake.plans.raw_zone import commit_day, issue_day
from forgelake.session import new_run_dir, ship_package
from forgelake.sinks.files import replace_on_success
from forgelake.sinks.raw_zone import write_daily_jsonl, write_jsonl
from forgelake.sources.raw_zone import read_daily_jsonl
from forgelake.sources.forge_api import register

#: The collector's default window: the last three days.
DEFAULT_DAYS = 3


def window(since: dt.datetime | None = None, until: dt.datetime | None = None,
           num_days: int = DEFAULT_DAYS) -> tuple[str, str]:
    """``(since, until)`` as ISO text for the API.

    A non-zero ``num_days`` sets the window to the ``num_days`` days before
    ``until`` (default: now) and overrides ``since``; with ``num_days=0`` the given
    ``since`` and ``until`` are used as they are.
    """
    until = until or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if num_days:
        since = until - dt.timedelta(days=num_days)
    if since is None:
        raise ValueError("give since, or a non-zero num_days")
    return since.strftime("%Y-%m-%dT%H:%M:%SZ"), until.strftime("%Y-%m-%dT%H:%M:%SZ")


def fetch(spark: SparkSession, repo_list: DataFrame, kind: str, since: str | None = None,
          until: str | None = None, **options: str) -> DataFrame:
    """Fetched documents of ``kind`` for every repository named in ``repo_list`` lines."""
    ship_package(spark)  # before registering: the source keeps the worker environment it was registered with
    register(spark)
    keys = [r.full_name for r in repo_list_keys(repo_list).orderBy("full_name").collect()]
    reader = spark.read.format("forge_api").option("kind", kind).option("repos", ",".join(keys))
    for key, value in {"since": since, "until": until, **options}.items():
        if value is not None:
            reader = reader.option(key, value)
    return reader.load()


def _documents(fetched: DataFrame, destination: str) -> DataFrame:
    """The documents of a fetch, which is run once; repositories that weren't found are listed in ``<destination>.missing``."""
    spark, stored = fetched.sparkSession, new_run_dir(fetched.sparkSession, "fetched")
    fetched.write.parquet(stored)
    rows = spark.read.schema(fetched.schema).parquet(stored)
    missing = rows.where("kind = 'missing'").select("repo", F.col("fetched_at").alias("asked_at"))
    replace_on_success(spark, missing.coalesce(1).write, f"{destination}.missing", "parquet")
    return rows.where("doc is not null")


def missing_repositories(spark: SparkSession, destination: str) -> DataFrame:
    """Repositories that the last collection into ``destination`` asked for in vain: repo, asked_at."""
    return spark.read.schema("repo string, asked_at timestamp").parquet(f"{destination}.missing")


def collect_commits(spark: SparkSession, repo_list: DataFrame, destination: str, since: str, until: str,
                    **options: str) -> DataFrame:
    """Fetch commits in the window and land them by committer day; returns the landed zone."""
    docs = _documents(fetch(spark, repo_list, "commits", since, until, **{"missing": "report", **options}), destination)
    write_daily_jsonl(docs.select("doc", commit_day().alias("day")), destination)
    return read_daily_jsonl(spark, destination)


def collect_issues(spark: SparkSession, repo_list: DataFrame, destination: str, since: str, until: str,
                   **options: str) -> DataFrame:
    """Fetch issues and pull requests updated in the window (all states) and land them by updated day."""
    docs = _documents(fetch(spark, repo_list, "issues", since, until, **{"missing": "report", **options}), destination)
    write_daily_jsonl(docs.select("doc", issue_day().alias("day")), destination)
    return read_daily_jsonl(spark, destination)


def collect_repositories(spark: SparkSession, repo_list: DataFrame, destination: str, **options: str) -> DataFrame:
    """Fetch one metadata document per repository and replace the repositories file."""
    docs = _documents(fetch(spark, repo_list, "repos", **{"missing": "report", **options}), destination)
    write_jsonl(docs, destination)
    return spark.read.text(destination).select(F.col("value").alias("doc"))
