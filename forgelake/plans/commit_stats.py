"""Commit analytics: per-repository and per-author reports over loaded commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelake.functions.dates import day_from_text, utc_ts
from forgelake.operators.commits import account_occurrences, commits_from_good, parse_commits
from forgelake.operators.issues import issues_from_good, parse_issues
from forgelake.operators.stats import exact_percentiles
from forgelake.sources.lines import commit_lines, issue_lines


def _good(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_commits(commit_lines(spark, tables_dir)).where(F.col("reason").isNull())


def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded commits narrowed to the columns the author reports read."""
    return commits_from_good(_good(spark, tables_dir), ["sha", "repo", "author_id", "created_at"])


def daily_repo_commit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct commits per repository and committer day (a sha counts once per repository)."""
    good = _good(spark, tables_dir)
    rows = good.select(F.col("p.repo").alias("repo"), F.col("p.sha").alias("sha"),
                       day_from_text(F.col("p.commit.committer.date")).alias("commit_date"))
    return (rows.where(F.col("commit_date").isNotNull()).select("repo", "commit_date", "sha").distinct()
            .groupBy("repo", "commit_date").agg(F.count("*").alias("commits")))


def fork_shared_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shas seen under two or more repositories, with the repositories listed once each.

    (sha, repo) pairs are deduplicated first, so a sha's list is bounded by the
    number of repositories holding it.
    """
    good = _good(spark, tables_dir)
    pairs = good.select(F.col("p.sha").alias("sha"), F.col("p.repo").alias("repo")).where(
        F.col("repo").isNotNull()).distinct()
    return (pairs.groupBy("sha").agg(F.array_sort(F.collect_list("repo")).alias("repos"))
            .withColumn("repo_count", F.size("repos")).where(F.col("repo_count") >= 2))


def user_login_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account id and login: first and last seen, and whether it is the current login."""
    occ = account_occurrences(_good(spark, tables_dir))
    per = occ.groupBy("id", "login").agg(F.min("written_at").alias("first_seen"),
                                         F.max("written_at").alias("last_seen"))
    current = per.groupBy("id").agg(F.max(F.struct("last_seen", "login")).alias("__cur"))
    return (per.join(current, "id")
            .withColumn("is_current", F.coalesce(
                (F.col("__cur.last_seen") == F.col("last_seen")) & F.col("login").eqNullSafe(F.col("__cur.login")),
                F.lit(False)))
            .select("id", "login", "first_seen", "last_seen", "is_current"))


def distinct_contributors_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits and exact distinct authors per repository and month of the author date."""
    c = _commits(spark, tables_dir).where(F.col("created_at").isNotNull()).withColumn(
        "month", F.trunc(F.col("created_at").cast("date"), "month"))
    # Two-level count: distinct (repo, month, author) first, then per (repo, month);
    # no single task has to hold one group's set of authors.
    per_author = c.groupBy("repo", "month", "author_id").agg(F.count("*").alias("n"))
    return per_author.groupBy("repo", "month").agg(
        F.sum("n").cast("bigint").alias("commits"), F.count("author_id").alias("authors"))


def contributor_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: active days and the longest run of consecutive active days.

    Active days are deduplicated first, so each author's window holds at most
    one row per calendar day of the history.
    """
    days = (_commits(spark, tables_dir).where(F.col("author_id").isNotNull() & F.col("created_at").isNotNull())
            .select("author_id", F.col("created_at").cast("date").alias("d")).distinct())
    w = Window.partitionBy("author_id").orderBy("d")
    islands = days.withColumn("__grp", F.date_sub(F.col("d"), F.row_number().over(w).cast("int")))
    runs = islands.groupBy("author_id", "__grp").agg(F.count("*").alias("len"), F.min("d").alias("start"))
    best = runs.groupBy("author_id").agg(
        F.sum("len").alias("active_days"),
        F.max(F.struct(F.col("len"), F.negative(F.unix_date("start")).alias("neg"), F.col("start"))).alias("__b"))
    return best.select("author_id", F.col("active_days").cast("bigint"),
                       F.col("__b.len").cast("int").alias("longest_streak"), F.col("__b.start").alias("streak_start"))


def commits_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits per weekday (Monday 0) and hour of the author's written clock."""
    c = _commits(spark, tables_dir).where(F.col("created_at").isNotNull())
    return c.groupBy(F.weekday("created_at").cast("int").alias("dow"),
                     F.hour("created_at").cast("int").alias("hour")).agg(F.count("*").alias("commits"))


def commit_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository: how far committer time trails author time, in hours (offsets applied)."""
    good = _good(spark, tables_dir)
    # One per (sha, repo): the earliest-written line (then the earliest times), without moving documents.
    one = (good.select(F.col("p.sha").alias("sha"), F.col("p.repo").alias("repo"), "written_at",
                       utc_ts(F.col("p.commit.author.date")).alias("a"),
                       utc_ts(F.col("p.commit.committer.date")).alias("c"))
           .where(F.col("a").isNotNull() & F.col("c").isNotNull())
           .groupBy("sha", "repo").agg(F.min(F.struct("written_at", "a", "c")).alias("b"))
           .select("sha", "repo", ((F.unix_micros("b.c") - F.unix_micros("b.a")) / F.lit(3.6e9)).alias("delay_hours")))
    counts = one.groupBy("repo").agg(F.count("*").alias("commits"),
                                     F.count(F.when(F.col("delay_hours") > 0, 1)).alias("delayed_commits"))
    p90 = exact_percentiles(one, ["repo"], "delay_hours", {"p90_delay_hours": 0.9})
    return counts.join(p90.select("repo", "p90_delay_hours"), "repo", "left")


def repo_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per repository seen in commits or issues with activity counts."""
    c = _commits(spark, tables_dir)
    per_author = c.groupBy("repo", "author_id").agg(F.count("*").alias("n"), F.min("created_at").alias("lo"),
                                                   F.max("created_at").alias("hi"))
    cs = per_author.groupBy("repo").agg(F.sum("n").cast("bigint").alias("commits"),
                                        F.count("author_id").alias("contributors"),
                                        F.min("lo").alias("first_commit_at"), F.max("hi").alias("last_commit_at"))
    issues = issues_from_good(parse_issues(issue_lines(spark, tables_dir)).where(F.col("reason").isNull()), columns=["repo", "state"])
    latest = issues.groupBy("id").agg(F.max(F.struct("updated_at", "state", "repo")).alias("b"))
    per_issue = issues.select("id", "repo").distinct()
    ic = per_issue.groupBy("repo").agg(F.count("*").alias("issues"))
    oc = latest.where(F.col("b.state") == "open").groupBy(F.col("b.repo").alias("repo")).agg(
        F.count("*").alias("open_issues"))
    out = cs.join(ic, "repo", "full").join(oc, "repo", "full").where(F.col("repo").isNotNull())
    return out.select("repo", F.coalesce("commits", F.lit(0)).alias("commits"),
                      F.coalesce("contributors", F.lit(0)).alias("contributors"),
                      "first_commit_at", "last_commit_at",
                      F.coalesce("issues", F.lit(0)).alias("issues"),
                      F.coalesce("open_issues", F.lit(0)).alias("open_issues"))


#: log2 of the HLL sketch's register count: about 0.8% relative standard error,
#: and exact counting (coupon list and set modes) for the first few hundred values.
HLL_LG_K = 14


def hll_estimate(col: str, lg_k: int = HLL_LG_K):
    """Distinct-count estimate from a mergeable HLL sketch with a few KB of state per group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per repository and month of the author date."""
    c = _commits(spark, tables_dir).where(F.col("author_id").isNotNull() & F.col("created_at").isNotNull())
    return c.groupBy("repo", F.trunc(F.col("created_at").cast("date"), "month").alias("month")).agg(
        hll_estimate("author_id").alias("approx_authors"))


def approx_daily_distinct_committers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct committer accounts per committer day, all repositories pooled."""
    good = _good(spark, tables_dir)
    rows = good.select(day_from_text(F.col("p.commit.committer.date")).alias("commit_date"),
                       F.col("p.committer.id").alias("cid")).where(
        F.col("commit_date").isNotNull() & F.col("cid").isNotNull())
    return rows.groupBy("commit_date").agg(hll_estimate("cid").alias("approx_committers"))



def committer_rename_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account ids that appeared under another login: one row per change of login.

    Sightings of an id are ordered by time (then by login); each one under another login
    than the one before it is a change, so a change back counts, too.  Sightings that
    repeat the login are dropped within each day first: the window per id runs over its
    days and changes only, however often an account commits.
    """
    occ = account_occurrences(_good(spark, tables_dir)).where(F.col("login").isNotNull())
    seen = occ.select("id", "login", "written_at").distinct().withColumn("day", F.to_date("written_at"))
    before = lambda *keys: F.lag("login").over(Window.partitionBy(*keys).orderBy("written_at", "login"))
    changes = seen.withColumn("old_login", before("id", "day")).where(~F.col("old_login").eqNullSafe(F.col("login")))
    return (changes.withColumn("old_login", before("id")).where(F.col("old_login") != F.col("login"))
            .select("id", "old_login", F.col("login").alias("new_login"), F.col("written_at").alias("changed_at")))


def repo_weekly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository and week (Monday) of the author date: commits and distinct authors.

    Weeks between a repository's first and last active week that have no commits
    are listed with zeros, so the series has no gaps for charts.  The calendar is
    expanded per repository from two dates, bounded by the weeks of its history.
    """
    c = (_commits(spark, tables_dir).where(F.col("created_at").isNotNull() & F.col("repo").isNotNull())
         .withColumn("week", F.date_trunc("week", F.col("created_at")).cast("date")))
    per_author = c.groupBy("repo", "week", "author_id").agg(F.count("*").alias("n"))
    weekly = per_author.groupBy("repo", "week").agg(F.sum("n").cast("bigint").alias("commits"),
                                                    F.count("author_id").alias("authors"))
    spans = weekly.groupBy("repo").agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    calendar = spans.select("repo", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    return calendar.join(weekly, ["repo", "week"], "left").select(
        "repo", "week", F.coalesce("commits", F.lit(0)).alias("commits"),
        F.coalesce("authors", F.lit(0)).alias("authors"))
