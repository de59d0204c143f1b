"""Issue history jobs: point-in-time state, daily snapshots and issue reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelake.functions.dates import hours_between, instant, wall_time
from forgelake.operators.issues import (
    ISSUE_COLUMNS, SNAPSHOT_COLUMNS, fetched_history, issues_from_good, latest_revision, parse_issues, snapshots,
)
from forgelake.operators.stats import exact_percentiles
from forgelake.session import new_run_dir
from forgelake.sinks.warehouse import Warehouse, new_load_id
from forgelake.plans.warehouse import load_batch
from forgelake.sources.lines import issue_lines

TODAY = dt.date(2024, 12, 31)


def history(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The ``issues`` history (load rules applied) computed from issue lines: its key and ``columns``, or all."""
    return issues_from_good(parse_issues(issue_lines(spark, tables_dir)).where(F.col("reason").isNull()), columns=list(columns))


def issues_as_of(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Each issue's latest revision at or before ``cutoff``."""
    return latest_revision(history(spark, tables_dir), cutoff).select(*ISSUE_COLUMNS)


def issue_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each issue's latest revision plus its number of history rows (synthetic ones included)."""
    h = history(spark, tables_dir)
    payload = [c for c in ISSUE_COLUMNS if c != "id"]
    best = F.max(F.struct(F.col("updated_at").alias("__k"), F.struct(*payload).alias("r")))
    return h.groupBy("id").agg(best.alias("b"), F.count("*").alias("revisions")).select(
        *[F.col("id") if c == "id" else F.col(f"b.r.{c}").alias(c) for c in ISSUE_COLUMNS], "revisions")


def snapshot_range(spark: SparkSession, tables_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    return snapshots(history(spark, tables_dir, *SNAPSHOT_COLUMNS), start, end)


def daily_issue_snapshots(spark: SparkSession, tables_dir: str, today: dt.date = TODAY,
                          num_days: int = 3) -> DataFrame:
    """Snapshots for ``today - num_days`` .. ``today``, appended to ``daily_issues`` (stored keys skipped)."""
    wh = Warehouse(spark, new_run_dir(spark, "daily-issues"))
    wh.init(["daily_issues"])
    snaps = snapshot_range(spark, tables_dir, today - dt.timedelta(days=num_days), today)
    wh.insert_new("daily_issues", snaps)
    return wh.table("daily_issues")


def backfill_issue_snapshots(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2023, 1, 1),
                             end: dt.date = TODAY) -> DataFrame:
    """Every day's snapshot in one pass, written partitioned by ``date``.

    The rows are rebalanced on ``date`` before the write: each task writes a few
    date folders instead of every task writing a file into every date, and
    adaptive execution splits a date with more rows than one task should hold.
    """
    out = new_run_dir(spark, "backfill")
    snaps = snapshot_range(spark, tables_dir, start, end)
    snaps.hint("rebalance", "date").write.mode("errorifexists").partitionBy("date").parquet(out)
    return spark.read.parquet(out).select(*SNAPSHOT_COLUMNS)


def _rerun(spark: SparkSession, tables_dir: str, overwrite: bool, boundary: dt.datetime,
           start: dt.date, end: dt.date) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "snapshot-rerun"))
    wh.init()
    lines = issue_lines(spark, tables_dir)
    cut = instant(boundary)
    load_batch(wh, None, lines.where(F.col("written_at") < cut))
    wh.insert_new("daily_issues", snapshots(wh.table("issues"), start, end))
    load_batch(wh, None, lines)
    second = snapshots(wh.table("issues"), start, end)
    if overwrite:
        wh.replace_dates(second, new_load_id())
    else:
        wh.insert_new("daily_issues", second)
    return wh.table("daily_issues")


def snapshot_late_revision_rerun(spark: SparkSession, tables_dir: str,
                                 boundary: dt.datetime = dt.datetime(2024, 7, 1),
                                 start: dt.date = dt.date(2024, 6, 1), end: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Snapshot June from lines written before July, load the rest, snapshot again keeping stored rows."""
    return _rerun(spark, tables_dir, False, boundary, start, end)


def snapshot_overwrite_rerun(spark: SparkSession, tables_dir: str,
                             boundary: dt.datetime = dt.datetime(2024, 7, 1),
                             start: dt.date = dt.date(2024, 6, 1), end: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """As the late-revision rerun, but the second run replaces the recomputed dates."""
    return _rerun(spark, tables_dir, True, boundary, start, end)


def unnest_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per label of each history row; ``[null]`` gives one null row at position 1."""
    h = history(spark, tables_dir, "labels")
    return h.select("id", "updated_at", F.posexplode_outer("labels").alias("pos", "label")).select(
        "id", "updated_at", (F.col("pos") + 1).cast("int").alias("pos"), "label")


def label_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository and normalized label (trimmed, lower-cased): issues whose current revision has it."""
    cur = latest_revision(history(spark, tables_dir, "repo", "state", "labels"))
    lab = cur.select("id", "repo", "state", F.explode("labels").alias("label")).where(F.col("label").isNotNull())
    norm = lab.select("id", "repo", "state",
                      F.lower(F.regexp_replace("label", r"^\s+|\s+$", "")).alias("label")).distinct()
    return norm.groupBy("repo", "label").agg(
        F.count("*").alias("issues"), F.count(F.when(F.col("state") == "open", 1)).alias("open_issues"))


def open_issue_backlog(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2023, 1, 1),
                       end: dt.date = TODAY) -> DataFrame:
    """Per repository and day: issues open and closed at the start of the day.

    Counted straight from revision intervals: each revision adds its state to
    every day it is visible, so the issues-by-days snapshot is never built.
    """
    from forgelake.operators.issues import snapshot_intervals
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    iv = snapshot_intervals(history(spark, tables_dir, "repo", "state"))
    lo = F.greatest(F.col("first_day"), s)
    hi = F.least(F.coalesce(F.col("last_day"), e), e)
    spans = iv.withColumn("__lo", lo).withColumn("__hi", hi).where(F.col("__lo") <= F.col("__hi"))
    # Pre-aggregate identical spans, then expand only distinct (repo, state, span) rows.
    grouped = spans.groupBy("repo", "state", "__lo", "__hi").agg(F.count("*").alias("n"))
    days = grouped.withColumn("date", F.explode(F.sequence("__lo", "__hi")))
    return days.groupBy("repo", "date").agg(
        F.coalesce(F.sum(F.when(F.col("state") == "open", F.col("n"))), F.lit(0)).cast("bigint").alias("open_issues"),
        F.coalesce(F.sum(F.when(F.col("state") == "closed", F.col("n"))), F.lit(0)).cast("bigint")
        .alias("closed_issues"))


def issue_time_to_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository: closed issues and exact p50/p90 of hours from opening to closing."""
    cur = latest_revision(history(spark, tables_dir, "repo", "state", "created_at", "closed_at"))
    closed = cur.where((F.col("state") == "closed") & F.col("closed_at").isNotNull())
    hours = closed.select("repo", hours_between("created_at", "closed_at").alias("hours"))
    pct = exact_percentiles(hours, ["repo"], "hours", {"p50_hours": 0.5, "p90_hours": 0.9}).withColumnRenamed("repo", "of")
    counts = closed.groupBy("repo").agg(F.count("*").alias("closed_issues"))  # one without created_at counts, too
    return counts.join(pct, F.col("repo").eqNullSafe(F.col("of")), "left").select("repo", "closed_issues", "p50_hours", "p90_hours")


def reopened_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues whose fetched revisions go from closed to open at least once."""
    h = fetched_history(issue_lines(spark, tables_dir), ["repo", "number", "state"])
    w = Window.partitionBy("id").orderBy("updated_at")
    flips = h.withColumn("__prev", F.lag("state").over(w)).withColumn(
        "__re", ((F.col("__prev") == "closed") & (F.col("state") == "open")).cast("int"))
    return flips.groupBy("id").agg(
        F.sum("__re").cast("bigint").alias("reopen_count"),
        F.max(F.struct("updated_at", "repo", "number")).alias("b"),
    ).where(F.col("reopen_count") >= 1).select("id", F.col("b.repo").alias("repo"),
                                                F.col("b.number").alias("number"), "reopen_count")


def stale_open_issues(spark: SparkSession, tables_dir: str, day: dt.date = TODAY, idle_days: int = 90) -> DataFrame:
    """Issues open at the start of ``day`` without an update for ``idle_days`` days."""
    cutoff = dt.datetime.combine(day, dt.time())
    snap = latest_revision(history(spark, tables_dir, "repo", "number", "state"), cutoff)
    limit = wall_time(cutoff - dt.timedelta(days=idle_days))
    return (snap.where((F.col("state") == "open") & (F.col("updated_at") < limit))
            .select("id", "repo", "number", "updated_at",
                    F.datediff(F.lit(day), F.col("updated_at").cast("date")).cast("int").alias("idle_days")))


def pull_request_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository: plain issues, pull requests and merged pull requests, judged by the latest fetch."""
    h = fetched_history(issue_lines(spark, tables_dir), ["written_at", "repo", "pull_request"])
    latest = h.groupBy("id").agg(F.max(F.struct(
        F.col("updated_at"), F.negative(F.unix_micros("written_at")).alias("w"),
        F.col("repo"), F.col("pull_request"))).alias("b"))
    pr = F.col("b.pull_request")
    return latest.groupBy(F.col("b.repo").alias("repo")).agg(
        F.count(F.when(pr.isNull(), 1)).alias("issues"),
        F.count(F.when(pr.isNotNull(), 1)).alias("pull_requests"),
        F.count(F.when(pr.isNotNull() & pr.getField("merged_at").isNotNull(), 1)).alias("merged_pull_requests"))


def issue_label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issue and label (text as written): when fetched revisions first and last carried it,
    and whether the issue's latest fetched revision still does.

    Labels are exploded per revision (each revision's list holds a label once);
    both aggregations are keyed by issue, so no group outgrows one issue's revisions.
    """
    h = fetched_history(issue_lines(spark, tables_dir), ["repo", "labels"])
    latest = h.groupBy("id").agg(F.max(F.struct("updated_at", "repo", "labels")).alias("b")).select(
        "id", F.col("b.repo").alias("repo"), F.col("b.labels").alias("latest_labels"))
    seen = (h.select("id", "updated_at", F.explode("labels").alias("label")).where(F.col("label").isNotNull())
            .groupBy("id", "label").agg(F.min("updated_at").alias("first_seen_at"),
                                        F.max("updated_at").alias("last_seen_at")))
    return seen.join(latest, "id").select(
        "id", "repo", "label", "first_seen_at", "last_seen_at",
        F.coalesce(F.array_contains("latest_labels", F.col("label")), F.lit(False)).alias("on_latest"))


def snapshot_differences(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Issue-dates where stored snapshots and snapshots recomputed now disagree.

    ``kind`` is 'stale' (both exist, the revision differs in its update time or, where the
    snapshots have them, in state or closing time), 'missing' (only the
    recomputed one exists) or 'extra' (only a stored one exists).  Keyed by
    ``(id, date)``; a date holding two stored rows is compared by its latest one.
    """
    revision = F.struct("updated_at", *[c for c in ("state", "closed_at") if c in stored.columns and c in current.columns])
    s = stored.groupBy("id", "date").agg(F.max(revision).alias("s")).withColumn("stored_updated_at", F.col("s.updated_at"))
    c = current.select("id", "date", revision.alias("c"), F.col("updated_at").alias("current_updated_at"))
    both = s.join(c, ["id", "date"], "full")
    kind = (F.when(F.col("stored_updated_at").isNull(), "missing")
            .when(F.col("current_updated_at").isNull(), "extra")
            .when(~F.col("s").eqNullSafe(F.col("c")), "stale"))
    return both.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "id", "date", "stored_updated_at", "current_updated_at", "kind")


def snapshot_consistency_check(spark: SparkSession, tables_dir: str,
                               boundary: dt.datetime = dt.datetime(2024, 7, 1),
                               start: dt.date = dt.date(2024, 6, 1), end: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Snapshot ``start``..``end`` from lines written before ``boundary``, load every line,
    and list where the stored snapshots differ from ones recomputed from the full history."""
    wh = Warehouse(spark, new_run_dir(spark, "snapshot-check"))
    wh.init()
    lines = issue_lines(spark, tables_dir)
    load_batch(wh, None, lines.where(F.col("written_at") < instant(boundary)))
    wh.insert_new("daily_issues", snapshots(wh.table("issues"), start, end))
    load_batch(wh, None, lines)
    return snapshot_differences(wh.table("daily_issues"), snapshots(wh.table("issues"), start, end))
