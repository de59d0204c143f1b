"""Approximate reports stay inside their stated error bounds against exact answers."""

import math

from pyspark.sql import functions as F

from forgelake.plans import commit_stats, leaderboard


def test_approx_distinct_contributors_bounds(spark, sf001):
    approx = {(r.repo, r.month): r.approx_authors for r in commit_stats.approx_distinct_contributors(spark, sf001).collect()}
    exact = commit_stats.distinct_contributors_per_month(spark, sf001).where("authors > 0")
    exact = {(r.repo, r.month): r.authors for r in exact.collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        est = approx[key]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_approx_daily_committers_bounds(spark, sf001):
    from forgelake.operators.commits import parse_commits
    from forgelake.functions.dates import day_from_text
    from forgelake.sources.lines import commit_lines
    good = parse_commits(commit_lines(spark, sf001)).where(F.col("reason").isNull())
    exact = (good.select(day_from_text(F.col("p.commit.committer.date")).alias("d"), F.col("p.committer.id").alias("c"))
             .where("d is not null and c is not null").groupBy("d").agg(F.count_distinct("c").alias("n")))
    exact = {r.d: r.n for r in exact.collect()}
    approx = {r.commit_date: r.approx_committers for r in commit_stats.approx_daily_distinct_committers(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - n) <= 0.05 * n for d, n in exact.items())


def test_approx_commit_quantiles_rank_error(spark, sf001):
    board = leaderboard.top_committers_all_time(spark, sf001).collect()
    per_repo = {}
    for r in board:
        per_repo.setdefault(r.repo, []).append(r["count"])
    got = {r.repo: r for r in leaderboard.approx_commit_quantiles(spark, sf001).collect()}
    assert set(got) == set(per_repo)
    for repo, counts in per_repo.items():
        counts.sort()
        n = len(counts)
        assert got[repo].logins == n
        for q, value in ((0.5, got[repo].p50), (0.9, got[repo].p90), (0.99, got[repo].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, c in enumerate(counts) if c == value]
            assert any(abs(rank - target) <= 0.01 * n + 1 for rank in ranks)


def test_approx_top_committers_bounds(spark, sf001):
    board = leaderboard.top_committers_all_time(spark, sf001)
    totals = {r.login: r.t for r in board.groupBy("login").agg(F.sum("count").alias("t")).collect()}
    total = sum(totals.values())
    got = {r.login: r.approx_commits for r in leaderboard.approx_top_committers(spark, sf001).collect()}
    assert all(login in got for login, t in totals.items() if t > 0.01 * total)
    assert all(totals[login] >= 0.005 * total for login in got)
    assert all(totals[login] - 0.005 * total <= est <= totals[login] for login, est in got.items())
