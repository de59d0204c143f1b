"""Edge cases on small made-up inputs: loads, leaderboard, features, snapshots."""

import datetime as dt

import pytest

from forgelake.operators.commits import commit_rows, user_rows
from forgelake.operators.issues import issue_rows, snapshots
from forgelake.plans.leaderboard import leaderboard_tests, top_committers
from forgelake.plans.series import daily_counts, features
from tests.builders import commit_doc, commit_path, issue_doc, issue_path, lines_df

W = dt.datetime(2024, 1, 6, 1, 0)


@pytest.fixture(scope="module")
def commits(spark):
    rows = [
        ("c1", "o/a", 1, 1, "2024-01-01T10:00:00Z", None),
        ("c1", "o/a", 1, 1, "2024-01-01T10:00:00Z", None),
        ("c2", "o/a", 2, 1, "2024-01-01T23:59:59Z", "2023-12-30T09:00:00Z"),
        ("c3", "o/b", None, 1, "2024-01-02T00:00:00Z", None),
        ("c4", "o/a", 2, 9, "2024-01-02T12:00:00Z", None),
        ("c5", "o/a", 3, 3, "2024-01-05T08:00:00Z", None),
        ("c6", "o/b", None, None, "2024-01-05T09:00:00Z", None),
    ]
    return lines_df(spark, [(commit_path(d), W, commit_doc(s, r, a, c, d, ad)) for s, r, a, c, d, ad in rows])


def test_commit_and_user_counts(commits):
    assert commit_rows(commits).count() == 6
    assert user_rows(commits).count() == 4


def test_leaderboard_and_unique_failure(commits):
    board = top_committers(commit_rows(commits), user_rows(commits))
    assert sorted(tuple(r) for r in board.collect()) == [("ann", "o/a", 2), ("ann", "o/b", 1)]
    failures = {(r.test, r.login, r.occurrences) for r in leaderboard_tests(board).collect()}
    assert failures == {("unique", "ann", 2)}


def test_created_at_is_author_date(commits):
    row = commit_rows(commits).where("sha = 'c2'").first()
    assert row.created_at == dt.datetime(2023, 12, 30, 9, 0)
    assert row.author_id == "2" and row.committer_id == "1"


def test_features(commits):
    feats = features(daily_counts(commits)).orderBy("commit_date").collect()
    got = [(r.commit_date, r.commit_count, r.commit_count_lag1, r.commit_count_lag2, r.dow, r.commit_epoch)
           for r in feats]
    assert got == [
        (dt.date(2024, 1, 1), 3, None, None, 0, 1704067200),
        (dt.date(2024, 1, 2), 2, 3, None, 1, 1704153600),
        (dt.date(2024, 1, 5), 2, 2, 3, 4, 1704412800),
    ]


def test_renamed_account_keeps_first_login(spark):
    early = commit_doc("x1", "o/a", 1, 1, "2024-01-01T10:00:00Z")
    late = commit_doc("x2", "o/a", 1, 1, "2024-02-01T10:00:00Z").replace('"login": "ann"', '"login": "ann-new"')
    lines = lines_df(spark, [(commit_path("2024-02-01"), dt.datetime(2024, 2, 2), late),
                             (commit_path("2024-01-01"), dt.datetime(2024, 1, 2), early)])
    assert [r.login for r in user_rows(lines).collect()] == ["ann"]


def test_bad_lines_are_not_loaded(spark):
    good = commit_doc("g1", "o/a", 1, 1, "2024-01-01T10:00:00Z")
    # Deliberately damaged lines, made up for the test: an impossible date, cut-off text, a null key.
    bad_date = commit_doc("b1", "o/a", 1, 1, "2024-02-30T25:61:00Z")
    cut = good[:40]
    no_sha = good.replace('"sha": "g1"', '"sha": null')
    lines = lines_df(spark, [(commit_path("2024-01-01"), W, d) for d in (good, bad_date, cut, no_sha)])
    assert [r.sha for r in commit_rows(lines).collect()] == ["g1"]


@pytest.fixture(scope="module")
def issue_history(spark):
    rows = [
        (1, "closed", "2024-01-01T10:00:00Z", "2024-01-03T00:00:00Z", ["bug", "ui"], "2024-01-03T00:00:00Z", False),
        (1, "closed", "2024-01-01T10:00:00Z", "2024-01-03T00:00:00Z", ["bug", "ui"], "2024-01-03T00:00:00Z", False),
        (2, "open", "2024-01-01T08:00:00Z", "2024-01-02T23:00:00Z", [], None, False),
        (3, "closed", "2024-01-02T05:00:00Z", "2024-01-02T05:00:00Z", None, "2024-01-02T05:00:00Z", True),
        (4, "open", "2024-01-04T00:00:01Z", "2024-01-04T00:00:01Z", ["doc"], None, False),
    ]
    lines = lines_df(spark, [(issue_path(u), W, issue_doc(i, s, c, u, lab, cl, drop_labels=drop))
                             for i, s, c, u, lab, cl, drop in rows])
    return issue_rows(lines)


def test_issue_history_rows(issue_history):
    got = {(r.id, r.state, r.updated_at): r.labels for r in issue_history.collect()}
    assert len(got) == 5
    assert got[("1", "closed", dt.datetime(2024, 1, 3))] == ["bug", "ui"]
    assert got[("1", "open", dt.datetime(2024, 1, 1, 10))] == ["bug", "ui"]
    assert got[("2", "open", dt.datetime(2024, 1, 2, 23))] == [None]
    # The synthetic copy of issue 3 collides with its fetched revision; the fetched one stays.
    assert got[("3", "closed", dt.datetime(2024, 1, 2, 5))] == [None]
    assert ("3", "open", dt.datetime(2024, 1, 2, 5)) not in got


def test_snapshots_at_midnight(issue_history):
    snaps = snapshots(issue_history, dt.date(2024, 1, 1), dt.date(2024, 1, 4))
    got = sorted((r.date, r.id, r.state) for r in snaps.collect())
    d = dt.date
    assert got == [
        (d(2024, 1, 2), "1", "open"),
        (d(2024, 1, 3), "1", "closed"), (d(2024, 1, 3), "2", "open"), (d(2024, 1, 3), "3", "closed"),
        (d(2024, 1, 4), "1", "closed"), (d(2024, 1, 4), "2", "open"), (d(2024, 1, 4), "3", "closed"),
    ]


def test_snapshots_equal_per_date_latest(issue_history):
    """One pass over intervals equals the per-date 'latest revision at or before midnight'."""
    start, end = dt.date(2023, 12, 30), dt.date(2024, 1, 8)
    fast = {(r.id, r.date, r.updated_at) for r in snapshots(issue_history, start, end).collect()}
    slow = set()
    rows = issue_history.collect()
    day = start
    while day <= end:
        cutoff = dt.datetime.combine(day, dt.time())
        by_id = {}
        for r in rows:
            if r.updated_at <= cutoff and (r.id not in by_id or r.updated_at > by_id[r.id]):
                by_id[r.id] = r.updated_at
        slow |= {(i, day, u) for i, u in by_id.items()}
        day += dt.timedelta(days=1)
    assert fast == slow


def test_labels_kept_once_in_source_order(spark):
    doc = issue_doc(7, "open", "2024-01-01T00:00:00Z", "2024-01-01T00:00:00Z", ["b", "a", "b", " B "])
    rows = issue_rows(lines_df(spark, [(issue_path("2024-01-01"), W, doc)])).collect()
    assert rows[0].labels == ["b", "a", " B "]


def test_null_labels_read_as_missing(spark):
    doc = issue_doc(8, "open", "2024-01-01T00:00:00Z", "2024-01-01T00:00:00Z").replace('"labels": []', '"labels": null')
    rows = issue_rows(lines_df(spark, [(issue_path("2024-01-01"), W, doc)])).collect()
    assert rows[0].labels == [None]


def test_offset_is_dropped_from_wall_time(spark):
    doc = commit_doc("z1", "o/a", 1, 1, "2024-01-01T23:30:00-05:00")
    row = commit_rows(lines_df(spark, [(commit_path("2024-01-01"), W, doc)])).first()
    assert row.created_at == dt.datetime(2024, 1, 1, 23, 30)
    day = daily_counts(lines_df(spark, [(commit_path("2024-01-01"), W, doc)])).first()
    assert day.commit_date == dt.date(2024, 1, 1)


def test_empty_feature_input_raises(spark):
    from forgelake.plans.series import require_rows
    empty = lines_df(spark, [])
    with pytest.raises(ValueError):
        require_rows(daily_counts(empty), "features")


def test_changes_back_to_an_earlier_login_are_listed(spark, monkeypatch):
    from forgelake.plans import commit_stats
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    seen = [("1", "ann", at(1, 1)), ("1", "ann", at(1, 2)), ("1", "bea", at(1, 3)), ("1", "bea", at(2, 1)), ("1", "ann", at(3, 1)), ("2", "cy", at(1, 1))]
    monkeypatch.setattr(commit_stats, "_good", lambda *_: None)
    monkeypatch.setattr(commit_stats, "account_occurrences", lambda _: spark.createDataFrame(seen, "id string, login string, written_at timestamp"))
    got = sorted((r.changed_at.day, r.old_login, r.new_login) for r in commit_stats.committer_rename_report(spark, "").collect())
    assert got == [(1, "ann", "bea"), (3, "bea", "ann")]


def test_snapshots_of_the_same_time_differ_by_state(spark):
    from forgelake.plans.issues import snapshot_differences
    d, t = dt.date(2024, 6, 1), dt.datetime(2024, 5, 1)
    table = lambda *rows: spark.createDataFrame(list(rows), "id string, date date, updated_at timestamp_ntz, state string, closed_at timestamp_ntz")
    stored = table(("1", d, t, "open", None), ("2", d, t, "open", None), ("3", d, t, "closed", None))
    current = table(("1", d, t, "closed", t), ("2", d, t, "open", None), ("3", d, t, "closed", t))
    assert {(r.id, r.kind) for r in snapshot_differences(stored, current).collect()} == {("1", "stale"), ("3", "stale")}


def test_snapshot_differences_kinds(spark):
    from forgelake.plans.issues import snapshot_differences
    d, t = dt.date(2024, 6, 1), dt.datetime
    stored = spark.createDataFrame(
        [("1", d, t(2024, 5, 1)), ("1", d, t(2024, 5, 2)), ("2", d, t(2024, 5, 1)), ("3", d, t(2024, 5, 1))],
        "id string, date date, updated_at timestamp_ntz")
    current = spark.createDataFrame(
        [("1", d, t(2024, 5, 2)), ("2", d, t(2024, 5, 20)), ("4", d, t(2024, 5, 1))],
        "id string, date date, updated_at timestamp_ntz")
    got = {(r.id, r.kind) for r in snapshot_differences(stored, current).collect()}
    assert got == {("2", "stale"), ("3", "extra"), ("4", "missing")}
