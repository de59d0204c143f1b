"""Commit documents: parse, judge, and shape into ``commits`` and ``users`` rows.

A commit line is *good* when its document is a JSON object with a non-null
``sha`` and both ``commit.author.date`` and ``commit.committer.date`` are null,
missing or readable date-times.  Bad lines are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgelake.functions.dates import local_ts, readable
from forgelake.functions.json import is_object, with_parsed
from forgelake.operators.keyed import pick_first, pick_first_or_tied
from forgelake.schemas import ACCOUNT, COMMIT_DOC

ACCOUNT_FIELDS = [f.name for f in ACCOUNT.fields]
COMMIT_COLUMNS = ["sha", "node_id", "author_id", "created_at", "repo", "committer_id"]
USER_COLUMNS = ["login", "id", "node_id", "avatar_url", "url", "type", "user_view_type", "site_admin"]


def parse_commits(lines: DataFrame, schema: StructType = COMMIT_DOC) -> DataFrame:
    """Add ``p`` (the document parsed with ``schema``) and ``reason`` (null for good lines)."""
    p = F.col("p")
    reason = (
        F.when(~is_object(p), F.lit("not_json"))
        .when(p.sha.isNull(), F.lit("missing_key"))
        .when(~(readable(p.commit.author.date) & readable(p.commit.committer.date)), F.lit("bad_timestamp"))
    )
    return with_parsed(lines, schema).withColumn("reason", reason)


def good_commits(lines: DataFrame) -> DataFrame:
    """Parsed good commit lines: ``path, written_at, doc, p``."""
    return parse_commits(lines).where(F.col("reason").isNull()).drop("reason")


def commit_fields(parsed: DataFrame) -> DataFrame:
    """One ``commits`` row per good line (no dedupe), plus ``path``, ``written_at``, ``doc``."""
    p = F.col("p")
    return parsed.select(
        p.sha.alias("sha"), p.node_id.alias("node_id"), p.author.id.alias("author_id"),
        local_ts(p.commit.author.date).alias("created_at"), p.repo.alias("repo"),
        p.committer.id.alias("committer_id"), "path", "written_at", "doc",
    )


def commit_rows(lines: DataFrame) -> DataFrame:
    """The ``commits`` table content of ``lines``: one row per ``sha``.

    The line with the earliest ``written_at`` wins, then the smallest ``repo``,
    then the smallest document text.
    """
    return commits_from_good(good_commits(lines))


def commits_from_good(good: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``commit_rows`` over already parsed good lines.

    ``columns`` narrows the result (``sha`` is always kept): the winning row is
    chosen inside one aggregate, whose struct Catalyst cannot prune afterwards,
    so a job that needs few columns says so here and shuffles only those.
    """
    keep = [c for c in (columns or COMMIT_COLUMNS) if c != "sha"]
    rows = commit_fields(good)
    return pick_first(rows, ["sha"], ["written_at", "repo", "doc"], keep).select("sha", *keep)


def untied_commits(good: DataFrame) -> DataFrame:
    """``commits_from_good`` without reading document texts; where they would decide, ``tied`` is set."""
    keep = [c for c in COMMIT_COLUMNS if c != "sha"]
    return pick_first_or_tied(commit_fields(good), ["sha"], ["written_at", "repo"], keep)


def account_occurrences(parsed: DataFrame) -> DataFrame:
    """Author and committer accounts of good lines with a non-null id, one row per role.

    Both roles come out of one scan via ``inline`` over a two-element array.
    """
    p = F.col("p")
    roles = F.array(
        F.struct(F.lit("author").alias("role"), p.author.alias("acct")),
        F.struct(F.lit("committer").alias("role"), p.committer.alias("acct")),
    )
    return (
        parsed.select("path", "written_at", "doc", F.inline(roles))
        .where(F.col("acct.id").isNotNull())
        .select("path", "written_at", "role", *[F.col(f"acct.{c}").alias(c) for c in ACCOUNT_FIELDS])
    )


def user_rows(lines: DataFrame) -> DataFrame:
    """The ``users`` table content of ``lines``: one row per account id.

    The occurrence from the line with the earliest ``written_at`` wins, then the
    earliest ``path``, then the smallest ``login``; a renamed account keeps its
    earlier login.
    """
    return users_from_good(good_commits(lines))


def users_from_good(good: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``user_rows`` over already parsed good lines; ``columns`` narrows the result (``id`` is kept)."""
    occ = account_occurrences(good)
    keep = [c for c in (columns or USER_COLUMNS) if c != "id"]
    picked = pick_first(occ, ["id"], ["written_at", "path", "login"], keep)
    return picked.select("id", *keep) if columns else picked.select(*USER_COLUMNS)
