"""Raw-data quality jobs: required-key suites, drift, duplicates and lateness.

The commit suite checks every daily batch file (``commits/YYYY/MM/DD/data.json``)
for the top-level keys a load needs; the repository suite checks the single
repositories file.  Reports are DataFrames; ``run_*`` functions raise after the
whole report is computed when any check failed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from forgelake.functions.dates import day_from_text, local_ts, utc_day, utc_ts
from forgelake.functions.json import is_object, top_level_keys, with_parsed
from forgelake.functions.paths import batch_date_from_path, batch_parts
from forgelake.operators.quality import COMMIT_CHECKS, REPOSITORY_CHECKS, key_checks, raise_on_failures
from forgelake.operators.quarantine import quarantine_lines
from forgelake.schemas import COMMIT_DOC
from forgelake.session import new_run_dir
from forgelake.sources.lines import commit_lines, issue_lines, repo_lines

REPOSITORY_BATCH = "repositories/data.json"


def commit_batches(lines: DataFrame) -> DataFrame:
    """Lines of daily commit batches with ``batch_date``; other paths are dropped."""
    return lines.withColumn("batch_date", batch_date_from_path("path", "commits")).where(
        F.col("batch_date").isNotNull())


def commit_batch_report(lines: DataFrame) -> DataFrame:
    """``(batch_date, path, column, success)`` for every batch and required key."""
    return key_checks(commit_batches(lines), ["batch_date", "path"], COMMIT_CHECKS)


def validate_commit_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commit suite's report over every daily batch."""
    return commit_batch_report(commit_lines(spark, tables_dir))


def run_commit_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check all batches, then raise naming the failed ones if any check failed."""
    report = validate_commit_batches(spark, tables_dir).cache()
    raise_on_failures(report, "path", "commit batches")
    return report


def files_written_on(lines: DataFrame, run_day: dt.date) -> DataFrame:
    """Distinct paths that got a line on ``run_day`` (UTC day of ``written_at``)."""
    return lines.where(utc_day("written_at") == F.lit(run_day)).select("path").distinct()


def listed_files_report(lines: DataFrame, listed: DataFrame) -> DataFrame:
    """The commit suite over the listed files (``path``), each judged on all its lines; others in the list are ignored."""
    return commit_batch_report(lines.join(listed, "path", "left_semi"))


def validate_commit_files(spark: SparkSession, tables_dir: str, run_day: dt.date = dt.date(2024, 6, 2)) -> DataFrame:
    """The commit suite over the batches one collection run wrote, each judged on all its lines."""
    lines = commit_lines(spark, tables_dir)
    return listed_files_report(lines, files_written_on(lines, run_day))


def run_file_validation(spark: SparkSession, tables_dir: str, files: dt.date | Iterable[str]) -> DataFrame:
    """Check the given files, or those that one run wrote, then raise naming all that failed: the gate of a daily run."""
    lines = commit_lines(spark, tables_dir)
    listed = files_written_on(lines, files) if isinstance(files, dt.date) else spark.createDataFrame([(f,) for f in files], "path string")
    report = listed_files_report(lines, listed).cache()
    raise_on_failures(report, "path", "commit files")
    return report


def run_repository_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the repositories file, then raise naming the keys that it lacks."""
    report = validate_repositories(spark, tables_dir).cache()
    raise_on_failures(report, "column", "repository keys")
    return report


def repository_report(lines: DataFrame) -> DataFrame:
    """``(column, success)`` for the repositories file; an empty input fails every check."""
    checks = key_checks(lines.withColumn("__one", F.lit(1)), ["__one"], REPOSITORY_CHECKS).drop("__one")
    spark = lines.sparkSession
    empty = spark.createDataFrame([(c, False) for c in REPOSITORY_CHECKS], "column string, success boolean")
    return checks.unionByName(empty.join(checks.select("column"), "column", "left_anti"))


def validate_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repository_report(repo_lines(spark, tables_dir))


def validation_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    commits = validate_commit_batches(spark, tables_dir).select(
        F.lit("commits").alias("suite"), F.col("path").alias("batch"), "column", "success")
    repos = validate_repositories(spark, tables_dir).select(
        F.lit("repositories").alias("suite"), F.lit(REPOSITORY_BATCH).alias("batch"), "column", "success")
    return commits.unionByName(repos)


def validation_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Both suites' results stored as a table (a fresh folder replaces any previous report)."""
    from forgelake.sinks.files import replace_on_success
    target = path or f"{new_run_dir(spark, 'validation')}/validation_report"
    replace_on_success(spark, validation_report_rows(spark, tables_dir).write, target, "parquet")
    return spark.read.parquet(target)


def verdict(report: DataFrame) -> DataFrame:
    """One row per suite: distinct batches, failed checks, and pass when none failed."""
    spark = report.sparkSession
    suites = spark.createDataFrame([("commits",), ("repositories",)], "suite string")
    per = report.groupBy("suite").agg(F.count_distinct("batch").alias("batches"),
                                      F.count(F.when(~F.col("success"), 1)).alias("failed_checks"))
    return suites.join(per, "suite", "left").select(
        "suite", F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"),
        F.coalesce("failed_checks", F.lit(0)).cast("bigint").alias("failed_checks"),
        (F.coalesce("failed_checks", F.lit(0)) == 0).alias("success"))


def validation_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return verdict(validation_report_rows(spark, tables_dir))


def key_presence_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kind, day and top-level key: lines holding the key and parseable lines of the day."""
    parts = []
    for kind, lines, folder in (("commit", commit_lines(spark, tables_dir), "commits"),
                                ("issue", issue_lines(spark, tables_dir), "issues")):
        parts.append(lines.select(F.lit(kind).alias("kind"), batch_date_from_path("path", folder).alias("day"),
                                  top_level_keys("doc").alias("keys")))
    rows = parts[0].unionByName(parts[1]).where(F.col("day").isNotNull() & F.col("keys").isNotNull())
    # Lines of one day mostly share one key set: count key sets first (combined map-side),
    # then expand each distinct set into its keys.
    sets = rows.groupBy("kind", "day", F.array_sort(F.array_distinct("keys")).alias("keys")).agg(
        F.count("*").alias("n"))
    totals = sets.groupBy("kind", "day").agg(F.sum("n").cast("bigint").alias("lines"))
    per_key = (sets.select("kind", "day", F.explode("keys").alias("key_name"), "n")
               .groupBy("kind", "day", "key_name").agg(F.sum("n").cast("bigint").alias("with_key")))
    return per_key.join(totals, ["kind", "day"]).select("kind", "day", "key_name", "with_key", "lines")


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kind and file: lines, distinct documents, repeats, and repeats within one run.

    Counted from ``(path, doc, written_at)`` groups, so each document is
    shuffled once as a hash and a count instead of as text.
    """
    parts = []
    for kind, lines in (("commit", commit_lines(spark, tables_dir)), ("issue", issue_lines(spark, tables_dir))):
        parts.append(lines.select(F.lit(kind).alias("kind"), "path", "written_at",
                                  F.sha2("doc", 256).alias("h"), F.length("doc").alias("len")))
    rows = parts[0].unionByName(parts[1])
    per_run = rows.groupBy("kind", "path", "h", "len", "written_at").agg(F.count("*").alias("n"))
    per_doc = per_run.groupBy("kind", "path", "h", "len").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("same_run"))
    return per_doc.groupBy("kind", "path").agg(
        F.sum("n").cast("bigint").alias("lines"), F.count("*").alias("distinct_docs"),
        F.sum("same_run").cast("bigint").alias("same_run_repeats")).select(
        "kind", "path", "lines", "distinct_docs", (F.col("lines") - F.col("distinct_docs")).alias("repeated"),
        "same_run_repeats")


#: The collector's default lookback in days.
LOOKBACK_DAYS = 3


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository: lines, lines later than the lookback, early lines and the largest delay."""
    p = F.col("p")
    cdate = p.getField("commit").getField("committer").getField("date")
    readable_day = F.when(is_object(p) & local_ts(cdate).isNotNull(), day_from_text(cdate))
    rows = with_parsed(commit_lines(spark, tables_dir), COMMIT_DOC).select(
        F.when(is_object(p), p.getField("repo")).alias("repo"), readable_day.alias("cday"), "written_at")
    rows = rows.where(F.col("repo").isNotNull() & F.col("cday").isNotNull()).withColumn(
        "delay", F.datediff(utc_day("written_at"), F.col("cday")))
    return rows.groupBy("repo").agg(
        F.count("*").alias("lines"), F.count(F.when(F.col("delay") > LOOKBACK_DAYS, 1)).alias("late_lines"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("early_lines"), F.max("delay").cast("int").alias("max_delay_days"))


def path_day_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit lines filed under a day other than their committer time's UTC day, or under none."""
    p = F.col("p")
    rows = with_parsed(commit_lines(spark, tables_dir), COMMIT_DOC).select(
        "path", is_object(p).alias("ok"), p.getField("sha").alias("sha"),
        batch_date_from_path("path", "commits").alias("filed_day"),
        utc_day(utc_ts(p.getField("commit").getField("committer").getField("date"))).alias("utc_day"))
    return rows.where(F.col("ok") & ~F.col("filed_day").eqNullSafe(F.col("utc_day")) | (
        F.col("ok") & (F.col("filed_day").isNull() | F.col("utc_day").isNull()))).select(
        "path", "sha", "filed_day", "utc_day")


def daily_batch_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily commit batches with their date parts and line counts, by date."""
    lines = commit_batches(commit_lines(spark, tables_dir))
    y, m, d = batch_parts("path", "commits")
    return (lines.groupBy("path", "batch_date").agg(F.count("*").alias("lines"))
            .select("path", "batch_date", y.alias("year"), m.alias("month"), d.alias("day"), "lines")
            .orderBy("batch_date"))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Bad lines of all three kinds with their reason, stored in a quarantine table."""
    target = path or f"{new_run_dir(spark, 'quarantine')}/quarantine"
    quarantine_lines(commit_lines(spark, tables_dir), issue_lines(spark, tables_dir),
                     repo_lines(spark, tables_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


