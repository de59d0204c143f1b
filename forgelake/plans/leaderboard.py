"""The committer leaderboard and the reports built on it.

The leaderboard counts commits per ``(login, repo)`` for human committers:
commits are matched to users on the *committer* id, and only users of type
``User`` other than the ``web-flow`` merge account count.

Plan shape: commits are first counted per ``(committer_id, repo)`` (partial
aggregation collapses a hot committer such as the merge account before any
shuffle), then joined to the filtered users, then summed per ``(login, repo)``.
The join therefore sees one row per committer and repository instead of one
per commit, and no side is broadcast without a size check (AQE may switch to a
broadcast join at run time when the users side is measured small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelake.operators.commits import commits_from_good, parse_commits, users_from_good
from forgelake.operators.quality import not_null_violations, unique_violations
from forgelake.sinks.files import replace_on_success
from forgelake.sources.lines import commit_lines

#: The web interface's merge account, excluded from the leaderboard.
MERGE_ACCOUNT = "web-flow"


def human_users(users: DataFrame) -> DataFrame:
    return users.where((F.col("type") == "User") & (F.col("login") != MERGE_ACCOUNT))


def top_committers(commits: DataFrame, users: DataFrame) -> DataFrame:
    """``(login, repo, count)`` ordered by count descending."""
    per_committer = commits.where(F.col("committer_id").isNotNull()).groupBy("committer_id", "repo").agg(
        F.count("*").alias("n"))
    joined = per_committer.join(human_users(users).select(F.col("id").alias("committer_id"), "login"),
                                "committer_id")
    return (joined.groupBy("login", "repo").agg(F.sum("n").cast("bigint").alias("count"))
            .orderBy(F.desc("count"), "login", "repo"))


def materialize(df: DataFrame, name: str, as_table: bool = False, path: str | None = None) -> DataFrame:
    """Store a result as a temporary view (default) or as a Parquet table at ``path``, in place of an older one."""
    if not as_table:
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if path is None:
        raise ValueError("a table needs a path")
    replace_on_success(df.sparkSession, df.write, path, "parquet")
    return df.sparkSession.read.parquet(path)


def _commits_and_users(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Loaded commits and users, narrowed to what the leaderboard reports read."""
    good = parse_commits(commit_lines(spark, tables_dir)).where(F.col("reason").isNull())
    return (commits_from_good(good, ["sha", "repo", "committer_id", "created_at"]),
            users_from_good(good, ["id", "login", "type"]))


def top_committers_all_time(spark: SparkSession, tables_dir: str, as_table: bool = False,
                            path: str | None = None) -> DataFrame:
    """The all-time leaderboard from loaded commits and users, stored as a view by default."""
    commits, users = _commits_and_users(spark, tables_dir)
    return materialize(top_committers(commits, users), "top_committers_all_time", as_table, path)


def leaderboard_tests(leaderboard: DataFrame) -> DataFrame:
    """Failing values of the leaderboard's declared tests: unique and not-null on ``login``."""
    uniq = unique_violations(leaderboard, ["login"]).select(F.lit("unique").alias("test"), "login", "occurrences")
    nn = not_null_violations(leaderboard, "login").select(F.lit("not_null").alias("test"), "login", "occurrences")
    return uniq.unionByName(nn)


def check_leaderboard(leaderboard: DataFrame, warn: bool = False) -> DataFrame:
    """Run the tests; raise when any fails unless ``warn`` is set.  Returns the failures."""
    failures = leaderboard_tests(leaderboard)
    if not warn:
        found = failures.agg(F.count("*"), F.array_join(F.sort_array(F.collect_list(F.concat_ws(":", "test", "login"))), ", ")).first()
        if found[0]:
            raise ValueError(f"leaderboard data tests failed: {found[1]}")
    return failures


def leaderboard_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard's test failures, reported as rows (warn mode)."""
    return check_leaderboard(top_committers_all_time(spark, tables_dir), warn=True)


def top_committers_by_month(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """Per repository and month, the ``top`` human committers by commits, ties kept.

    Counts are pre-aggregated per ``(committer_id, repo, month)`` before the join.
    The rank window runs per ``(repo, month)`` over one row per login, so a
    group is bounded by the month's distinct committers, not its commits.
    """
    commits, users = _commits_and_users(spark, tables_dir)
    monthly = (commits.where(F.col("created_at").isNotNull() & F.col("committer_id").isNotNull())
               .withColumn("month", F.trunc(F.col("created_at").cast("date"), "month"))
               .groupBy("committer_id", "repo", "month").agg(F.count("*").alias("n")))
    joined = monthly.join(human_users(users).select(F.col("id").alias("committer_id"), "login"), "committer_id")
    per_login = joined.groupBy("repo", "month", "login").agg(F.sum("n").cast("bigint").alias("commits"))
    w = Window.partitionBy("repo", "month").orderBy(F.desc("commits"))
    return (per_login.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)
            .select("repo", "month", "login", "commits", "rank"))


def bot_commit_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository: commits, and those committed by bots, the merge account, or nobody known."""
    commits, users = _commits_and_users(spark, tables_dir)
    per = commits.groupBy("repo", "committer_id").agg(F.count("*").alias("n"))
    joined = per.join(users.select(F.col("id").alias("committer_id"), "type", "login",
                                   F.lit(True).alias("__known")), "committer_id", "left")
    return joined.groupBy("repo").agg(
        F.sum("n").cast("bigint").alias("commits"),
        F.coalesce(F.sum(F.when(F.col("type") == "Bot", F.col("n"))), F.lit(0)).cast("bigint").alias("bot_commits"),
        F.coalesce(F.sum(F.when(F.col("login") == MERGE_ACCOUNT, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("web_flow_commits"),
        F.coalesce(F.sum(F.when(F.col("committer_id").isNull() | F.col("__known").isNull(), F.col("n"))),
                   F.lit(0)).cast("bigint").alias("unknown_committer"),
    )


def approx_top_committers(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Heavy committers over all repositories: every login above ``support`` of all counted commits.

    One aggregation pass: per-login totals are combined map-side (the state per
    task is bounded by the logins it sees), then only logins above half the
    support are kept.  The totals are exact, which satisfies the estimate bounds.
    """
    lb = top_committers_all_time(spark, tables_dir)
    totals = lb.groupBy("login").agg(F.sum("count").cast("bigint").alias("approx_commits"))
    grand = lb.agg(F.sum("count")).first()[0] or 0
    return totals.where(F.col("approx_commits") >= F.lit(support / 2 * grand)).select("login", "approx_commits")


def approx_commit_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Per repository, p50/p90/p99 of commits per committer within rank error ``1/accuracy``."""
    lb = top_committers_all_time(spark, tables_dir)
    q = F.percentile_approx("count", [0.5, 0.9, 0.99], accuracy)
    return lb.groupBy("repo").agg(F.count("*").alias("logins"), q.alias("__q")).select(
        "repo", "logins", F.col("__q")[0].cast("bigint").alias("p50"),
        F.col("__q")[1].cast("bigint").alias("p90"), F.col("__q")[2].cast("bigint").alias("p99"))

