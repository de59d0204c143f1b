"""Commits linked to the issues and pull requests that their messages mention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.operators.commits import parse_commits
from forgelake.operators.issues import latest_revision
from forgelake.operators.keyed import pick_first
from forgelake.plans.issues import history
from forgelake.schemas import COMMIT_MESSAGE_DOC
from forgelake.sources.lines import commit_lines

#: Digits of a number that still fits a 64-bit integer, whatever they are.
MOST_DIGITS = 18


def mentioned_numbers(message: Column) -> Column:
    """The distinct numbers written as ``#123`` in a text; longer ones than ``MOST_DIGITS`` are no mention."""
    found = F.regexp_extract_all(message, F.lit("#([0-9]+)"), F.lit(1))
    return F.array_distinct(F.transform(F.filter(found, lambda d: F.length(d) <= MOST_DIGITS), lambda d: d.cast("long")))


def link_mentions(commits: DataFrame, issues: DataFrame) -> DataFrame:
    """One row per commit (sha, repo, numbers), number and issue (id, repo, number, title, state) with that number.

    A mention that fits no issue keeps its row.  Commits that name the same number very
    often are spread by the join's skew handling, as only they repeat, not the issues.
    """
    mentions = commits.select("sha", "repo", F.explode("numbers").alias("number"))
    known = issues.where(F.col("repo").isNotNull() & F.col("number").isNotNull()).select(
        "repo", "number", F.col("id").alias("issue_id"), "title", "state")
    return mentions.join(known, ["repo", "number"], "left").select("sha", "repo", "number", "issue_id", "title", "state")


def commit_issue_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded commit's mentions with the current state of the issues that they name."""
    p = F.col("p")
    good = parse_commits(commit_lines(spark, tables_dir), COMMIT_MESSAGE_DOC).where(F.col("reason").isNull())
    rows = good.select(p.sha.alias("sha"), p.repo.alias("repo"), mentioned_numbers(p.commit.message).alias("numbers"), "written_at", "doc")
    commits = pick_first(rows, ["sha"], ["written_at", "repo", "doc"], ["repo", "numbers"])
    return link_mentions(commits, latest_revision(history(spark, tables_dir, "repo", "number", "title", "state")))
