"""Warehouse loads: commits, users and issues from raw lines, insert-if-absent.

``load_batch`` parses the raw lines once and persists the fields that it needs;
document texts are kept of bad lines only.  It computes the new rows of every
target, checks them, and only then writes, so a failure in one target leaves all
tables unchanged.  A dry run computes the same counts and
writes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgelake.functions.dates import instant, utc_day
from forgelake.operators.commits import commits_from_good, good_commits, parse_commits, untied_commits, users_from_good
from forgelake.operators.issues import good_issues, issues_from_good, parse_issues, untied_issues
from forgelake.operators.quarantine import bad_lines
from forgelake.session import new_run_dir
from forgelake.sinks.files import path_exists
from forgelake.sinks.warehouse import STORED, Warehouse, new_load_id
from forgelake.sources.lines import commit_lines, issue_lines

LOAD_COUNTS = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("files_read", T.LongType()),
    T.StructField("lines_staged", T.LongType()), T.StructField("quarantined", T.LongType()),
    T.StructField("rows_inserted", T.LongType()),
])


def _look_over(sources: dict[str, tuple[DataFrame, DataFrame]]) -> dict[str, list[int]]:
    """Per source of parsed lines and rows one per key: files, lines, bad lines, and keys that only texts decide.

    One job for all, which also fills the persisted frames.
    """
    parts = []
    for name, (parsed, first) in sources.items():
        parts += [parsed.agg(F.lit(name), F.count_distinct("path"), F.count("*"), F.count(F.when(F.col("reason").isNotNull(), 1)), F.lit(0)),
                  first.agg(F.lit(name), F.lit(0), F.lit(0), F.lit(0), F.count_if("tied"))]
    found = {name: [0] * 4 for name in sources}
    for name, *values in reduce(DataFrame.union, parts).collect() if parts else []:
        found[name] = [x + y for x, y in zip(found[name], values)]
    return found


def _narrow(parsed: DataFrame) -> DataFrame:
    """Parsed lines without the text of good ones."""
    return parsed.withColumn("doc", F.when(F.col("reason").isNotNull(), F.col("doc"))).persist(StorageLevel.MEMORY_AND_DISK)


def _decided(first: DataFrame, ties: int, keys: list[str], again: Callable[[Callable[[DataFrame], DataFrame]], DataFrame]) -> DataFrame:
    """Rows one per key; keys whose first rows tie are picked anew by ``again``, which reads the texts of their lines.

    ``again`` takes a function that keeps the rows of tied keys.
    """
    if not ties:
        return first.drop("tied")
    tied = first.where("tied").select(*keys)
    return first.where(~F.col("tied")).drop("tied").unionByName(again(lambda rows: rows.join(tied, keys, "left_semi")))


def load_batch(wh: Warehouse, commit_src: DataFrame | None, issue_src: DataFrame | None,
               commit: bool = True, load_id: str | None = None, copies_included: bool = False) -> DataFrame:
    """Load commits, users and issues from raw lines; return counts per target.

    Columns: ``target, files_read, lines_staged, quarantined, rows_inserted``.
    With ``commit=False`` nothing is written and the counts are what a committed
    run would insert.  A ``load_id`` makes the load idempotent per id: targets
    that a load with the same id already published are skipped (count 0), which
    is how a replayed streaming micro-batch avoids writing twice.  ``copies_included``
    says that the issue lines already hold an open copy of each closed revision.
    """
    spark = wh.spark
    wh.ensure()
    load_id = load_id or new_load_id()
    parts: dict[str, DataFrame] = {}
    stats: dict[str, list[int]] = {}
    sources: dict[str, tuple[DataFrame, DataFrame]] = {}
    if commit_src is not None:
        parsed = _narrow(parse_commits(commit_src))
        sources["commit"] = parsed, untied_commits(parsed.where(F.col("reason").isNull())).persist(StorageLevel.MEMORY_AND_DISK)
    if issue_src is not None:
        parsed = _narrow(parse_issues(issue_src))
        sources["issue"] = parsed, untied_issues(parsed.where(F.col("reason").isNull()), copies_included).persist(StorageLevel.MEMORY_AND_DISK)
    found = _look_over(sources)
    if commit_src is not None:
        parsed, first = sources["commit"]
        *stats["commits"], ties = found["commit"]
        stats["users"] = stats["commits"]
        texts = lambda tied: commits_from_good(tied(good_commits(commit_src).withColumn("sha", F.col("p.sha"))))
        parts["commits"] = wh.new_rows("commits", wh.without_erased("commits", _decided(first, ties, ["sha"], texts)))
        parts["users"] = wh.new_rows("users", wh.without_erased("users", users_from_good(parsed.where(F.col("reason").isNull()))))
    if issue_src is not None:
        first = sources["issue"][1]
        *stats["issues"], ties = found["issue"]

        def issue_texts(tied: Callable[[DataFrame], DataFrame]) -> DataFrame:
            # All revisions of issues with a tied key are picked from, as a copy's key isn't its line's own.
            lines = good_issues(issue_src).withColumn("id", F.col("p.id"))
            some = lines.join(first.where("tied").select("id").distinct(), "id", "left_semi").drop("id")
            return tied(issues_from_good(some, keep_flag=True, copies_included=copies_included).drop("written_at"))

        parts["issues"] = wh.new_rows("issues", _decided(first, ties, ["id", "updated_at"], issue_texts).select(*STORED["issues"].fieldNames()))
    bad = [bad_lines(parsed, kind) for kind, (parsed, _) in sources.items()]
    quarantine = reduce(DataFrame.unionByName, bad) if bad else None
    if quarantine is not None:
        if wh.is_empty("quarantine"):
            parts["quarantine"] = quarantine
        else:
            stored_q = wh.stored("quarantine")
            parts["quarantine"] = quarantine.join(stored_q, list(STORED["quarantine"].fieldNames()), "left_anti")
    done = {t for t in parts if wh.published(load_id, t)}
    parts = {t: df for t, df in parts.items() if t not in done}
    try:
        if commit:
            counts = wh.stage(load_id, parts)
            wh.publish(load_id, list(parts))
        else:
            counts = {t: df.count() for t, df in parts.items()}
        counts.update({t: 0 for t in done})
    finally:
        for df in (df for pair in sources.values() for df in pair):
            df.unpersist()
    rows = [(t, *stats[t], counts[t]) for t in ("commits", "users", "issues") if t in stats]
    return spark.createDataFrame(rows, LOAD_COUNTS)


def _fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    wh = Warehouse(spark, new_run_dir(spark, name))
    wh.init()
    return wh


def load_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load commit lines into an empty keyed ``commits`` table and return it."""
    wh = _fresh_warehouse(spark, "load-commits")
    load_batch(wh, commit_lines(spark, tables_dir), None)
    return wh.table("commits")


def load_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load commit lines' accounts into an empty keyed ``users`` table and return it."""
    wh = _fresh_warehouse(spark, "load-users")
    load_batch(wh, commit_lines(spark, tables_dir), None)
    return wh.table("users")


def load_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load issue lines (with synthetic open revisions) into an empty ``issues`` table."""
    wh = _fresh_warehouse(spark, "load-issues")
    load_batch(wh, None, issue_lines(spark, tables_dir))
    return wh.table("issues")


def load_batch_job(spark: SparkSession, tables_dir: str, commit: bool = True) -> DataFrame:
    """One committed load of commit and issue lines into empty tables; counts per target."""
    wh = _fresh_warehouse(spark, "load-batch")
    return load_batch(wh, commit_lines(spark, tables_dir), issue_lines(spark, tables_dir), commit=commit)


def reload_same_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the same input twice; the second run must insert nothing."""
    wh = _fresh_warehouse(spark, "reload")
    cl, il = commit_lines(spark, tables_dir), issue_lines(spark, tables_dir)
    first = load_batch(wh, cl, il).select("target", F.col("rows_inserted").alias("first_inserted"))
    second = load_batch(wh, cl, il).select("target", F.col("rows_inserted").alias("second_inserted"))
    after = _row_counts(wh, "rows_after")
    return first.join(second, "target").join(after, "target")


def _row_counts(wh: Warehouse, name: str) -> DataFrame:
    parts = [wh.table(t).agg(F.count("*").alias(name)).select(F.lit(t).alias("target"), name)
             for t in ("commits", "users", "issues")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def incremental_commit_load(spark: SparkSession, tables_dir: str,
                            boundary: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Store commits written before ``boundary`` (UTC), then append only unseen shas of the rest.

    Returns the appended rows.
    """
    wh = _fresh_warehouse(spark, "incremental")
    lines = commit_lines(spark, tables_dir)
    cut = instant(boundary)
    load_batch(wh, lines.where(F.col("written_at") < cut), None)
    load_id = new_load_id()
    later = commits_from_good(parse_commits(lines.where(F.col("written_at") >= cut))
                              .where(F.col("reason").isNull()))
    wh.insert_new("commits", later, load_id)
    return wh.load_rows("commits", load_id).select(*STORED["commits"].fieldNames())


# -- resumable loads -----------------------------------------------------------------

PROGRESS = T.StructType([T.StructField("run_date", T.DateType()), T.StructField("lines", T.LongType())])


def _run_date(df: DataFrame) -> DataFrame:
    return df.withColumn("__run", utc_day("written_at"))


def pending_runs(wh: Warehouse, commit_src: DataFrame, issue_src: DataFrame) -> DataFrame:
    """Collection runs (UTC days of ``written_at``) with more lines than were loaded: ``run_date, lines``."""
    spark, path = wh.spark, f"{wh.root}/_progress"
    done = (spark.read.schema(PROGRESS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], PROGRESS))
    loaded = done.groupBy("run_date").agg(F.max("lines").alias("loaded"))
    days = _run_date(commit_src).select("__run").unionByName(_run_date(issue_src).select("__run"))
    runs = days.groupBy(F.col("__run").alias("run_date")).agg(F.count("*").alias("lines"))
    return runs.join(loaded, "run_date", "left").where(F.col("lines") > F.coalesce("loaded", F.lit(0))).select("run_date", "lines")


def resume(wh: Warehouse, commit_src: DataFrame, issue_src: DataFrame,
           stop_after: dt.date | None = None, runs_per_load: int = 1) -> int:
    """Load every collection run that isn't fully loaded yet, in ascending order.

    Each load is recorded with its runs' line counts as soon as it is published, so a
    crash repeats one load at most, which inserts nothing new; a run that got lines since
    is loaded again.  ``runs_per_load`` joins consecutive runs in one load, which gives the
    same tables with fewer jobs when a long history is loaded.  The list of runs, one row per
    day, is read by the Spark driver.  Returns the number of runs loaded.
    """
    pending = pending_runs(wh, commit_src, issue_src)
    if stop_after is not None:
        pending = pending.where(F.col("run_date") <= F.lit(stop_after))
    runs = sorted(pending.collect())
    for k in range(0, len(runs), runs_per_load):
        part = runs[k:k + runs_per_load]
        first, last = part[0].run_date, part[-1].run_date + dt.timedelta(days=1)
        of_part = ((F.col("written_at") >= instant(dt.datetime.combine(first, dt.time())))
                   & (F.col("written_at") < instant(dt.datetime.combine(last, dt.time()))))
        load_batch(wh, commit_src.where(of_part), issue_src.where(of_part))
        wh.spark.createDataFrame(part, PROGRESS).coalesce(1).write.mode("append").parquet(f"{wh.root}/_progress")
    return len(runs)


def resume_load(spark: SparkSession, tables_dir: str, stop_after: dt.date = dt.date(2024, 3, 31),
                runs_per_load: int = 100) -> DataFrame:
    """Load a history in groups of runs, stop after ``stop_after``, restart, and report final row counts."""
    root = new_run_dir(spark, "resume")
    cl, il = commit_lines(spark, tables_dir), issue_lines(spark, tables_dir)
    first = Warehouse(spark, root)
    first.init()
    resume(first, cl, il, stop_after=stop_after, runs_per_load=runs_per_load)
    restarted = Warehouse(spark, root)
    resume(restarted, cl, il, runs_per_load=runs_per_load)
    return _row_counts(restarted, "rows")


def init_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw lines, then drop and recreate the four keyed tables.

    Returns one row per table with its key and row counts before and after the
    re-initialisation (after is always 0).  Dropped data is set aside, not deleted.
    """
    wh = _fresh_warehouse(spark, "init")
    load_batch(wh, commit_lines(spark, tables_dir), issue_lines(spark, tables_dir))
    names = ["commits", "users", "issues", "daily_issues"]
    dropped = wh.init()
    from forgelake.schemas import TABLES
    def tagged(df: DataFrame, before: int) -> DataFrame:
        return df.select(F.lit(before).alias("b"), F.lit(1 - before).alias("a"))

    parts = [tagged(wh.read_folder(t, dropped[t]), 1).unionByName(tagged(wh.table(t), 0))
             .agg(F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("rows_before"),
                  F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("rows_after"))
             .select(F.lit(t).alias("table"), F.lit(", ".join(TABLES[t][1])).alias("key"), "rows_before", "rows_after")
             for t in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
