"""Bus factor, retention, mentions and the week ahead on small made-up rows."""

import datetime as dt

import pytest

from forgelake.plans import forecast, mentions as m, people
from forgelake.plans.series import commit_features
from tests.builders import commit_doc, commit_path, lines_df


def test_bus_factor_cuts_among_equal_authors(spark):
    wrote = {"a": {1: 4, 2: 2, 3: 2, 4: 2, 5: 1, 6: 1}, "b": {1: 1}, "c": {1: 5, 2: 5}, "d": dict.fromkeys(range(1, 8), 3), "e": {9: 4}}
    commits = [(f"{repo}{a}-{k}", repo, str(a)) for repo, authors in wrote.items() for a, n in authors.items() for k in range(n)]
    commits += [("x", None, "1"), ("y", "a", None), ("z", "a", "77")]
    users = [(str(i), f"u{i}", "User") for i in range(1, 8)] + [("9", "web-flow", "User"), ("77", None, "User")]
    got = people.bus_factor(spark.createDataFrame(commits, "sha string, repo string, author_id string"), spark.createDataFrame(users, "id string, login string, type string"))
    assert {r.repo: tuple(r)[1:] for r in got.collect()} == {"a": (12, 6, 2, 4 / 12), "b": (1, 1, 1, 1.0), "c": (10, 2, 1, 0.5), "d": (21, 7, 4, 3 / 21)}


def test_retention_counts_each_contributor_once_a_month(spark):
    at = [("1", "2023-11-30"), ("1", "2023-11-01"), ("1", "2024-01-31"), ("2", "2023-11-15"), ("3", "2024-01-01"), (None, "2024-01-01"), ("4", None)]
    rows = [(str(k), a, dt.datetime.fromisoformat(d) if d else None) for k, (a, d) in enumerate(at)]
    got = people.retention(spark.createDataFrame(rows, "sha string, author_id string, created_at timestamp_ntz"))
    assert sorted((r[0].isoformat(), *r[1:]) for r in got.collect()) == [("2023-11-01", 0, 2, 2), ("2023-11-01", 2, 2, 1), ("2024-01-01", 0, 1, 1)]


def test_mentions_and_shared_numbers(spark):
    text = "fixes #7, #007 and a#12b ##3 #" + "0" * 17 + "4 #" + "1" * 19 + " # 5 #\u0661"
    (row,) = spark.createDataFrame([(text,)], "t string").select(m.mentioned_numbers(m.F.col("t")).alias("n")).collect()
    assert row.n == [7, 12, 3, 4]
    commits = spark.createDataFrame([("s", "o/a", [7, 8]), ("t", None, [7]), ("u", "o/a", [])], "sha string, repo string, numbers array<long>")
    issues = spark.createDataFrame([("1", "o/a", 7, " t ", "open"), ("2", "o/a", 7, None, "closed"), ("3", None, 7, "x", "open"), ("4", "o/b", 8, "x", "open")],
                                   "id string, repo string, number long, title string, state string")
    assert {tuple(r) for r in m.link_mentions(commits, issues).collect()} == {
        ("s", "o/a", 7, "1", " t ", "open"), ("s", "o/a", 7, "2", None, "closed"), ("s", "o/a", 8, None, None, None), ("t", None, 7, None, None, None)}


def days(spark, tmp_path, counts):
    """Line tables with so many commits on each day from 2024-05-01."""
    rows = []
    for k, n in enumerate(counts):
        date = f"2024-05-{k + 1:02}T01:00:00Z"
        rows += [(commit_path(date), dt.datetime(2024, 6, 1), commit_doc(f"{k}-{i}", "o/a", 1, 1, date)) for i in range(n)]
    lines_df(spark, rows).write.parquet(f"{tmp_path}/commit_lines.parquet")
    return str(tmp_path)


def test_the_week_ahead_feeds_on_its_own_predictions(spark, tmp_path):
    folder = days(spark, tmp_path, [3, 9] * 15)
    rows = forecast.forecast_next_week(spark, folder, max_iter=3).collect()
    assert [r.date for r in rows] == [dt.date(2024, 5, 31) + dt.timedelta(days=k) for k in range(7)]
    assert [r.dow for r in rows] == [r.date.weekday() for r in rows]
    series = [3.0, 9.0, *[r.prediction for r in rows]]
    assert [(r.commit_count_lag2, r.commit_count_lag1) for r in rows] == list(zip(series, series[1:]))[:7]
    features = commit_features(spark, folder)
    # The same model, applied as a table of features, predicts the first day alike.
    first = spark.createDataFrame([(rows[0].date, 0, rows[0].dow, 9, 3, 0, 0, (rows[0].date - dt.date(1970, 1, 1)).days * 86400)], features.schema)
    assert forecast.predict(forecast.fit(features, max_iter=3), first).first().prediction == pytest.approx(rows[0].prediction)


def test_short_and_empty_series(spark, tmp_path):
    first, second = forecast.forecast_next_week(spark, days(spark, tmp_path / "one", [4]), days=2, max_iter=2).collect()
    assert (first.commit_count_lag1, first.commit_count_lag2, second.commit_count_lag2) == (4.0, None, 4.0)
    with pytest.raises(ValueError):
        forecast.forecast_next_week(spark, days(spark, tmp_path / "none", []))
