"""Issue documents: revisions, synthetic open revisions, snapshots.

Each good issue line is a *fetched* revision.  Every fetched revision in state
``closed`` also yields a *synthetic* copy in state ``open`` with
``updated_at = created_at`` and all other fields unchanged, so the history
shows the issue open from its creation.  The history is keyed by
``(id, updated_at)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.dates import local_ts, readable, wall_time
from forgelake.functions.json import is_object, with_parsed
from forgelake.operators.keyed import pick_first, pick_first_or_tied
from forgelake.schemas import ISSUE_DOC

ISSUE_COLUMNS = [
    "url", "repository_url", "id", "node_id", "number", "title", "labels", "state", "locked",
    "comments", "created_at", "updated_at", "closed_at", "author_association", "repo",
]
SNAPSHOT_COLUMNS = ["id", "number", "state", "created_at", "updated_at", "closed_at", "date", "repo"]


def parse_issues(lines: DataFrame) -> DataFrame:
    """Add ``p`` (the parsed document) and ``reason`` (null for good lines)."""
    p = F.col("p")
    reason = (
        F.when(~is_object(p), F.lit("not_json"))
        .when(p.id.isNull() | p.updated_at.isNull(), F.lit("missing_key"))
        .when(~(readable(p.created_at) & readable(p.updated_at) & readable(p.closed_at)), F.lit("bad_timestamp"))
    )
    return with_parsed(lines, ISSUE_DOC).withColumn("reason", reason)


def good_issues(lines: DataFrame) -> DataFrame:
    return parse_issues(lines).where(F.col("reason").isNull()).drop("reason")


def label_names(labels) -> F.Column:
    """Label names in source order, each once; a missing, null or empty list gives ``[null]``."""
    names = F.array_distinct(F.transform(labels, lambda lab: lab.getField("name")))
    return F.when(F.coalesce(F.size(names), F.lit(0)) > 0, names).otherwise(
        F.array(F.lit(None).cast("string")))


def fetched_revisions(lines: DataFrame) -> DataFrame:
    """One issues-shaped row per good line, plus ``written_at``, ``doc`` and the raw ``p``."""
    return revisions_from_good(good_issues(lines))


def revisions_from_good(good: DataFrame) -> DataFrame:
    """``fetched_revisions`` over already parsed good lines."""
    p = F.col("p")
    return good.select(
        p.url.alias("url"), p.repository_url.alias("repository_url"), p.id.alias("id"),
        p.node_id.alias("node_id"), p.number.try_cast("bigint").alias("number"), p.title.alias("title"),
        label_names(p.labels).alias("labels"), p.state.alias("state"), p.locked.try_cast("boolean").alias("locked"),
        p.comments.try_cast("bigint").alias("comments"), local_ts(p.created_at).alias("created_at"),
        local_ts(p.updated_at).alias("updated_at"), local_ts(p.closed_at).alias("closed_at"),
        p.author_association.alias("author_association"), p.repo.alias("repo"),
        "written_at", "doc", "p",
    )


def with_synthetic_open(fetched: DataFrame) -> DataFrame:
    """Fetched revisions plus one synthetic open copy per closed revision.

    Both come from a single pass: each row explodes into itself and, when closed,
    its copy.  ``synthetic`` is 0 for fetched rows and 1 for copies;
    ``source_updated_at`` is the updated time of the revision a copy was made from.
    """
    base = [c for c in fetched.columns if c not in ("state", "updated_at")]
    variants = F.filter(
        F.array(
            F.struct(F.lit(0).alias("synthetic"), F.col("state").alias("state"),
                     F.col("updated_at").alias("updated_at"),
                     F.lit(None).cast("timestamp_ntz").alias("source_updated_at")),
            F.struct(F.lit(1).alias("synthetic"), F.lit("open").alias("state"),
                     F.col("created_at").alias("updated_at"),
                     F.col("updated_at").alias("source_updated_at")),
        ),
        lambda v: (v.synthetic == 0) | (F.col("state") == "closed"),
    )
    return (
        fetched.select(*base, F.inline(variants))
        .where(F.col("updated_at").isNotNull())
    )


def with_included_open(fetched: DataFrame) -> DataFrame:
    """Revisions of a source that already holds an open copy of each closed one, shaped as by ``with_synthetic_open``.

    A copy looks like a revision fetched before any update, so both count as synthetic: a
    closed revision with the same key wins over them.
    """
    copy = (F.col("state") == "open") & (F.col("updated_at") == F.col("created_at"))
    return fetched.withColumns({"synthetic": F.when(copy, 1).otherwise(0), "source_updated_at": F.lit(None).cast("timestamp_ntz")})


def issue_rows(lines: DataFrame, keep_flag: bool = False) -> DataFrame:
    """The ``issues`` history content of ``lines``: one row per ``(id, updated_at)``.

    On a key collision a fetched revision beats a synthetic copy; among fetched
    rows the earliest ``written_at`` then the smallest document wins; among copies
    the earliest-written source, then the earliest source ``updated_at``.
    """
    return issues_from_good(good_issues(lines), keep_flag)


def issues_from_good(good: DataFrame, keep_flag: bool = False, columns: list[str] | None = None,
                     copies_included: bool = False) -> DataFrame:
    """``issue_rows`` over already parsed good lines; with ``copies_included`` they hold the open copies themselves.

    ``columns`` narrows the result (the key is always kept), and with it what is shuffled:
    Catalyst cannot prune the struct that the winning row is chosen from.
    """
    fetched = revisions_from_good(good)
    candidates = with_included_open(fetched) if copies_included else with_synthetic_open(fetched)
    kept = ["id", "updated_at"] if columns else []
    kept = [c for c in ISSUE_COLUMNS if not columns or c in kept or c in columns]
    payload = [c for c in kept if c not in ("id", "updated_at")]
    if keep_flag:
        payload = payload + ["synthetic", "written_at"]
    order = ["synthetic", "written_at", "source_updated_at", "doc"]
    picked = pick_first(candidates, ["id", "updated_at"], order, payload)
    cols = kept + (["synthetic", "written_at"] if keep_flag else [])
    return picked.select(*cols)


def untied_issues(good: DataFrame, copies_included: bool = False) -> DataFrame:
    """``issues_from_good`` with ``synthetic``, without reading document texts; where they would decide, ``tied`` is set."""
    fetched = revisions_from_good(good)
    candidates = with_included_open(fetched) if copies_included else with_synthetic_open(fetched)
    return pick_first_or_tied(candidates, ["id", "updated_at"], ["synthetic", "written_at", "source_updated_at"],
                              [c for c in ISSUE_COLUMNS if c not in ("id", "updated_at")] + ["synthetic"])


def fetched_history(lines: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of fetched revisions only (no copies), one per ``(id, updated_at)`` chosen as in the load."""
    rows = fetched_revisions(lines).withColumn("pull_request", F.col("p.pull_request")).drop("p")
    return pick_first(rows, ["id", "updated_at"], ["written_at", "doc"], columns)


def latest_revision(history: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """Each issue's row with the greatest ``updated_at`` (at or before ``cutoff`` if given).

    A ``max`` over ``struct(updated_at, row)`` per id: one aggregate with a
    map-side partial step, no self-join.
    """
    h = history
    if cutoff is not None:
        h = h.where(F.col("updated_at") <= wall_time(cutoff))
    payload = [c for c in h.columns if c not in ("id",)]
    best = F.max(F.struct(F.col("updated_at").alias("__k"), F.struct(*payload).alias("__row")))
    return h.groupBy("id").agg(best.alias("__b")).select(
        "id", *[F.col(f"__b.__row.{c}").alias(c) for c in payload])


def snapshot_intervals(history: DataFrame) -> DataFrame:
    """Validity of each revision as start-of-day snapshots.

    A revision updated at ``t`` is visible from the first midnight at or after
    ``t`` (``first_day``) up to the day before the next revision becomes
    visible (``last_day``, null when it is the latest revision).
    """
    ceil_day = F.when(F.col("updated_at") == F.col("updated_at").cast("date").cast("timestamp_ntz"),
                      F.col("updated_at").cast("date")).otherwise(F.date_add(F.col("updated_at").cast("date"), 1))
    w = _issue_window()
    return (
        history.withColumn("first_day", ceil_day)
        .withColumn("__next_first", F.lead("first_day").over(w))
        .withColumn("last_day", F.date_sub(F.col("__next_first"), 1))
        .drop("__next_first")
    )


def _issue_window():
    from pyspark.sql import Window
    return Window.partitionBy("id").orderBy("updated_at")


def snapshots(history: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily start-of-day snapshots for every date in ``[start, end]``.

    For date ``d`` an issue appears with its latest revision updated at or before
    ``d 00:00:00``.  Computed in one pass: each revision's visibility interval is
    clipped to the range and expanded to its dates, so the output is issues x
    days without one scan per date.  Revisions of one issue are ordered inside
    one window partition; an issue has a handful of revisions, so partitions
    stay small however the issues spread over repositories.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    iv = snapshot_intervals(history.select(*[c for c in SNAPSHOT_COLUMNS if c != "date"]))
    lo = F.greatest(F.col("first_day"), s)
    hi = F.least(F.coalesce(F.col("last_day"), e), e)
    return (
        iv.where((F.col("first_day") <= e) & (F.coalesce(F.col("last_day"), e) >= s))
        .withColumn("__lo", lo).withColumn("__hi", hi)
        .where(F.col("__lo") <= F.col("__hi"))
        .withColumn("date", F.explode(F.sequence(F.col("__lo"), F.col("__hi"))))
        .select(*SNAPSHOT_COLUMNS)
    )
