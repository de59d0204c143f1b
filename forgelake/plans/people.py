"""Reports on the people behind commits: how few a repository depends on, and how many stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelake.operators.commits import commits_from_good, parse_commits, users_from_good
from forgelake.plans.leaderboard import human_users
from forgelake.sources.lines import commit_lines


def bus_factor(commits: DataFrame, users: DataFrame) -> DataFrame:
    """Per repository: commits by people, their authors, and the fewest authors who wrote half of the commits.

    Authors with equally many commits count as one row with their number, so a repository
    has few rows to sum up in order, however many people work on it.
    """
    authored = commits.where(F.col("repo").isNotNull()).groupBy("repo", "author_id").agg(F.count("*").alias("wrote"))
    people = authored.join(human_users(users).select(F.col("id").alias("author_id")), "author_id")
    alike = people.groupBy("repo", "wrote").agg(F.count("*").alias("held"))
    whole = Window.partitionBy("repo")
    before = whole.orderBy(F.desc("wrote")).rowsBetween(Window.unboundedPreceding, -1)
    summed = alike.select("repo", "wrote", "held", F.sum(F.col("wrote") * F.col("held")).over(whole).alias("commits"),
                          F.coalesce(F.sum(F.col("wrote") * F.col("held")).over(before), F.lit(0)).alias("earlier"),
                          F.coalesce(F.sum("held").over(before), F.lit(0)).alias("ahead"))
    missing = F.expr("(commits + 1) div 2") - F.col("earlier")  # commits still to be found when these authors' turn comes
    needed = F.when((missing > 0) & (missing <= F.col("wrote") * F.col("held")), F.col("ahead") + F.ceil(missing / F.col("wrote")))
    return summed.groupBy("repo", "commits").agg(
        F.sum("held").alias("authors"), F.max(needed).cast("long").alias("bus_factor"), F.max("wrote").alias("most")).select(
        "repo", "commits", "authors", "bus_factor", (F.col("most") / F.col("commits")).alias("top_share"))


def repo_bus_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How few people account for half of each repository's commits."""
    good = parse_commits(commit_lines(spark, tables_dir)).where(F.col("reason").isNull())
    return bus_factor(commits_from_good(good, ["sha", "repo", "author_id"]), users_from_good(good, ["id", "login", "type"]))


def retention(commits: DataFrame) -> DataFrame:
    """Contributors active in each month since their first commit, by month of arrival.

    A contributor is one row with the set of its active months, so each counts once a month.
    """
    month = F.trunc(F.col("created_at").cast("date"), "month")
    active = commits.where(F.col("author_id").isNotNull() & F.col("created_at").isNotNull()).groupBy("author_id").agg(
        F.collect_set(month).alias("months"))
    cohort = F.array_min("months")
    since = F.explode("months").alias("month")
    per = active.select(cohort.alias("cohort"), since).groupBy("cohort", "month").agg(F.count("*").alias("active"))
    sizes = per.where("month = cohort").select("cohort", F.col("active").alias("cohort_size"))
    return per.join(sizes, "cohort").select(
        "cohort", F.round(F.months_between("month", "cohort")).cast("int").alias("months_since"), "cohort_size", "active")


def contributor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many contributors stay active after their first commit, all repositories pooled."""
    good = parse_commits(commit_lines(spark, tables_dir)).where(F.col("reason").isNull())
    return retention(commits_from_good(good, ["sha", "author_id", "created_at"]))
