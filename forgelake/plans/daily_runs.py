"""The scheduled job: land each day's collection, check it, load what passes and log the run.

A run is a UTC day of ``written_at`` and holds the lines written that day.  Runs are taken in
groups: a single one on an ordinary day, many when a history is caught up with.  Either way
the tables and the log come out the same, as the earliest line of a key wins a load.

Each group has a folder below the warehouse, and a file or folder in it for each step done:

    <root>/_runs/<group>/lines/kind=<k>/run_day=<d>/   the lines as collected
    <root>/_runs/<group>/log/                          one row per run, written before the load
    <root>/_runs/<group>/_done                         the load is complete

A stopped job is started again with the same call: it first finishes the group that was left,
from its landed lines, and never loads or counts anything twice.

Commit lines of a run with a failed check aren't loaded.  They stay landed, and ``release``
loads them once somebody has looked at them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgelake.functions.dates import utc_day
from forgelake.operators.commits import account_occurrences, parse_commits
from forgelake.operators.issues import parse_issues, revisions_from_good, snapshots, with_synthetic_open
from forgelake.operators.keyed import new_keys
from forgelake.operators.quality import COMMIT_CHECKS, key_checks
from forgelake.plans.leaderboard import materialize, top_committers
from forgelake.plans.quality import commit_batches
from forgelake.plans.warehouse import load_batch
from forgelake.schemas import LINES
from forgelake.session import new_run_dir
from forgelake.sinks.files import list_names, path_exists, rename, write_text_file
from forgelake.sinks.warehouse import KEYS, Warehouse
from forgelake.sources.lines import commit_lines, issue_lines

LANDED = T.StructType([*LINES.fields, T.StructField("kind", T.StringType()), T.StructField("run_day", T.DateType())])
COUNTS = ["commit_lines", "issue_lines", "failed_checks"]
ADDED = ["commits_added", "users_added", "issues_added"]
LOG = T.StructType([T.StructField("run_day", T.DateType()), *[T.StructField(c, T.LongType()) for c in COUNTS],
                    T.StructField("passed", T.BooleanType()), *[T.StructField(c, T.LongType()) for c in ADDED],
                    T.StructField("logged_at", T.TimestampType())])

#: Days of issue snapshots before the last run's day.
SNAPSHOT_DAYS = 3


def _groups(wh: Warehouse) -> list[str]:
    return sorted(list_names(wh.spark, f"{wh.root}/_runs"))


def _done(wh: Warehouse, group: str) -> bool:
    return path_exists(wh.spark, f"{wh.root}/_runs/{group}/_done")


def run_log(wh: Warehouse) -> DataFrame:
    """One row per run: its lines, failed checks, whether its commits were loaded, and the keys it added.

    A run that was taken again, as it had got more lines or was released, adds up what it added.
    """
    folders = [f"{wh.root}/_runs/{g}/log" for g in _groups(wh) if _done(wh, g)]
    rows = wh.spark.read.schema(LOG).parquet(*folders) if folders else wh.spark.createDataFrame([], LOG)
    last = F.max_by(F.struct(*COUNTS, "passed"), "logged_at").alias("last")
    return (rows.groupBy("run_day").agg(last, *[F.sum(c).alias(c) for c in ADDED]).select("run_day", "last.*", *ADDED))


def pending(wh: Warehouse, commits: DataFrame, issues: DataFrame) -> DataFrame:
    """Lines with ``kind`` and ``run_day`` of all runs with more lines than the log says."""
    lines = (commits.select(*LINES.fieldNames(), F.lit("commit").alias("kind"))
             .unionByName(issues.select(*LINES.fieldNames(), F.lit("issue").alias("kind"))).withColumn("run_day", utc_day("written_at")))
    logged = run_log(wh).select("run_day", (F.col("commit_lines") + F.col("issue_lines")).alias("known"))
    new = lines.groupBy("run_day").count().join(logged, "run_day", "left").where(F.col("count") > F.coalesce("known", F.lit(0)))
    return lines.join(new.select("run_day"), "run_day", "left_semi").select(*LANDED.fieldNames())


def land(lines: DataFrame, wh: Warehouse) -> str:
    """Store the lines of some runs as a new group; it appears when it is complete."""
    group = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    staged = f"{wh.root}/_staging/{group}/lines"
    lines.hint("rebalance", "kind", "run_day").write.partitionBy("kind", "run_day").parquet(staged)
    rename(wh.spark, staged, f"{wh.root}/_runs/{group}/lines")
    return group


def landed(wh: Warehouse, group: str, kind: str) -> DataFrame:
    lines = wh.spark.read.schema(LANDED).parquet(f"{wh.root}/_runs/{group}/lines")
    return lines.where(F.col("kind") == kind).drop("kind")


def failed_checks(commits: DataFrame) -> DataFrame:
    """Failed pairs of batch and check per run, each batch judged by the run's own lines: run_day, failed_checks."""
    checks = key_checks(commit_batches(commits), ["run_day", "path"], COMMIT_CHECKS)
    return checks.groupBy("run_day").agg(F.count_if(~F.col("success")).alias("failed_checks"))


def added_keys(wh: Warehouse, commits: DataFrame, issues: DataFrame) -> DataFrame:
    """Keys that no load has stored yet, per run that has them first: run_day, target, n."""
    good = parse_commits(commits).where(F.col("reason").isNull())
    revisions = with_synthetic_open(revisions_from_good(parse_issues(issues).where(F.col("reason").isNull())))
    found = {"commits": good.select(F.col("p.sha").alias("sha"), "written_at"), "users": account_occurrences(good), "issues": revisions}
    parts = []
    for target, rows in found.items():
        first = rows.groupBy(*KEYS[target]).agg(F.min(utc_day("written_at")).alias("run_day"))
        fresh = first if wh.is_empty(target) else new_keys(first, wh.stored(target), KEYS[target])
        parts.append(fresh.groupBy("run_day").agg(F.count("*").alias("n")).select("run_day", F.lit(f"{target}_added").alias("target"), "n"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def finish(wh: Warehouse, group: str, released: bool = False) -> None:
    """Do the steps of a landed group that are still open: check and log, load, mark as done."""
    spark, folder = wh.spark, f"{wh.root}/_runs/{group}"
    commits, issues = landed(wh, group, "commit"), landed(wh, group, "issue")
    if not path_exists(spark, f"{folder}/log"):
        lines = spark.read.schema(LANDED).parquet(f"{folder}/lines").groupBy("run_day").agg(
            *[F.count_if(F.col("kind") == kind).alias(f"{kind}_lines") for kind in ("commit", "issue")])
        runs = lines.join(failed_checks(commits), "run_day", "left").withColumn("failed_checks", F.coalesce("failed_checks", F.lit(0)))
        runs = runs.withColumn("passed", F.lit(released) | (F.col("failed_checks") == 0))
        # One row per run: this is stored first, so that loading reads which runs passed instead of checking twice.
        checked = f"{wh.root}/_staging/{group}/checked-{uuid.uuid4().hex[:8]}"
        runs.write.parquet(checked)
        runs = spark.read.parquet(checked)
        good = commits.join(runs.where("passed").select("run_day"), "run_day", "left_semi")
        added = added_keys(wh, good, issues).groupBy("run_day").pivot("target", ADDED).agg(F.sum("n"))
        log = runs.join(added, "run_day", "left").select(
            "run_day", *COUNTS, "passed", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ADDED], F.current_timestamp().alias("logged_at"))
        staged = f"{wh.root}/_staging/{group}/log-{uuid.uuid4().hex[:8]}"
        log.coalesce(1).write.parquet(staged)
        rename(spark, staged, f"{folder}/log")
    passed = spark.read.schema(LOG).parquet(f"{folder}/log").where("passed").select("run_day")
    load_batch(wh, commits.join(passed, "run_day", "left_semi"), issues, load_id=group)
    write_text_file(spark, f"{folder}/_done", group)


def catch_up(wh: Warehouse, commits: DataFrame, issues: DataFrame, runs_per_group: int | None = None) -> DataFrame:
    """Run every pending day and return the log.

    ``runs_per_group`` splits a long history into loads of so many runs; the list of run days
    then passes through the Spark driver.
    """
    for group in _groups(wh):
        if not _done(wh, group):
            finish(wh, group)
    lines = pending(wh, commits, issues)
    if runs_per_group is None:
        days = [None] if not lines.isEmpty() else []
    else:
        days = sorted(r.run_day for r in lines.select("run_day").distinct().collect())[::runs_per_group]
    for k, day in enumerate(days):
        part = lines if day is None else lines.where(F.col("run_day") >= F.lit(day))
        part = part.where(F.col("run_day") < F.lit(days[k + 1])) if k + 1 < len(days) else part
        finish(wh, land(part, wh))
    refresh(wh)
    return run_log(wh)


def release(wh: Warehouse, run_day: dt.date) -> None:
    """Load the commit lines of a run that a failed check has held back."""
    if run_log(wh).where((F.col("run_day") == F.lit(run_day)) & ~F.col("passed")).isEmpty():
        raise ValueError(f"no blocked run on {run_day}")
    for group in reversed([g for g in _groups(wh) if _done(wh, g)]):  # the last group with the run has all its lines
        lines = wh.spark.read.schema(LANDED).parquet(f"{wh.root}/_runs/{group}/lines").where(F.col("run_day") == F.lit(run_day))
        if not lines.isEmpty():
            return finish(wh, land(lines, wh), released=True)


def refresh(wh: Warehouse) -> None:
    """Store issue snapshots for the last run's day and the days before it, and the committer leaderboard."""
    last = run_log(wh).agg(F.max("run_day")).first()[0]
    if last is None:
        return
    wh.replace_dates(snapshots(wh.table("issues"), last - dt.timedelta(days=SNAPSHOT_DAYS), last))
    materialize(top_committers(wh.table("commits"), wh.table("users")), "top_committers_all_time", as_table=True,
                path=f"{wh.root}/top_committers_all_time")


def daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every day of the collected history into empty tables; one row per run."""
    wh = Warehouse(spark, new_run_dir(spark, "daily-runs"))
    wh.init()
    return catch_up(wh, commit_lines(spark, tables_dir), issue_lines(spark, tables_dir))
