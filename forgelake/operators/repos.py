"""Repository documents and the repository list file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.dates import local_ts
from forgelake.functions.json import is_object, with_parsed
from forgelake.schemas import REPO_DOC

CATALOG_COLUMNS = ["id", "full_name", "owner_login", "private", "fork", "archived", "language",
                   "stargazers_count", "created_at", "pushed_at"]


def parse_repos(lines: DataFrame) -> DataFrame:
    p = F.col("p")
    reason = F.when(~is_object(p), F.lit("not_json")).when(p.id.isNull(), F.lit("missing_key"))
    return with_parsed(lines, REPO_DOC).withColumn("reason", reason)


def repository_catalog(lines: DataFrame) -> DataFrame:
    """One typed row per repository id; the latest-written line wins, then the greatest doc."""
    p = F.col("p")
    payload = [c for c in CATALOG_COLUMNS if c != "id"]
    rows = parse_repos(lines).where(F.col("reason").isNull()).select(
        p.id.try_cast("bigint").alias("id"), p.full_name.alias("full_name"), p.owner.login.alias("owner_login"),
        p.private.alias("private"), p.fork.alias("fork"), p.archived.alias("archived"),
        p.language.alias("language"), p.stargazers_count.alias("stargazers_count"),
        local_ts(p.created_at).alias("created_at"), local_ts(p.pushed_at).alias("pushed_at"),
        "written_at", "doc",
    )
    best = F.max(F.struct("written_at", "doc", F.struct(*payload).alias("r")))
    return rows.groupBy("id").agg(best.alias("b")).select(
        "id", *[F.col(f"b.r.{c}").alias(c) for c in payload])


def repo_list_keys(repo_list: DataFrame) -> DataFrame:
    """Repository keys from list lines: trimmed, comments and blanks skipped, one '/' required.

    Case is kept; repeated lines give one row.
    """
    line = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    parts = F.split(F.col("full_name"), "/", -1)
    return (
        repo_list.select(line.alias("full_name"))
        .where((F.length("full_name") > 0) & ~F.col("full_name").startswith("#"))
        .withColumn("__parts", parts)
        .where((F.size("__parts") == 2) & (F.length(F.col("__parts")[0]) > 0)
               & (F.length(F.col("__parts")[1]) > 0))
        .select("full_name", F.col("__parts")[0].alias("owner"), F.col("__parts")[1].alias("name"))
        .dropDuplicates(["full_name"])
    )
