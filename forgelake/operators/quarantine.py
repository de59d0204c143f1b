"""Bad raw lines set aside with the first reason they fail a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.operators.commits import parse_commits
from forgelake.operators.issues import parse_issues
from forgelake.operators.repos import parse_repos

QUARANTINE_COLUMNS = ["kind", "path", "written_at", "doc", "reason"]


def bad_lines(parsed: DataFrame, kind: str) -> DataFrame:
    """Rows of a parsed line frame whose ``reason`` is set, shaped for the quarantine table."""
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit(kind).alias("kind"), "path", "written_at", "doc", "reason")


def quarantine_lines(commit_lines: DataFrame | None = None, issue_lines: DataFrame | None = None,
                     repo_lines: DataFrame | None = None) -> DataFrame:
    """Bad lines of every given kind, one row per bad input row (repeats kept).

    Reasons, first match wins: ``not_json`` (not a JSON object), ``missing_key``
    (``sha`` for commits; ``id`` or ``updated_at`` for issues; ``id`` for
    repositories), ``bad_timestamp`` (a present date text that does not read).
    """
    parts = []
    if commit_lines is not None:
        parts.append(bad_lines(parse_commits(commit_lines), "commit"))
    if issue_lines is not None:
        parts.append(bad_lines(parse_issues(issue_lines), "issue"))
    if repo_lines is not None:
        parts.append(bad_lines(parse_repos(repo_lines), "repository"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
