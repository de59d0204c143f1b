"""Properties: results ignore input partitioning and order; loads are idempotent; windows are exact."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.operators.commits import commit_rows, user_rows
from forgelake.operators.issues import issue_rows
from forgelake.plans.collect import window
from forgelake.sources.lines import commit_lines, issue_lines
from tests.helpers import rows_of


def test_commit_and_user_rows_ignore_partitioning(spark, odd):
    lines = commit_lines(spark, odd)
    for fn in (commit_rows, user_rows):
        a = fn(lines)
        b = fn(lines.repartition(13).orderBy("doc"))
        assert rows_of(a, a.columns) == rows_of(b, a.columns)


def test_issue_rows_ignore_partitioning(spark, odd):
    lines = issue_lines(spark, odd)
    a = issue_rows(lines)
    b = issue_rows(lines.repartition(11))
    assert rows_of(a, a.columns) == rows_of(b, a.columns)


def test_loading_twice_equals_loading_once(spark, odd):
    lines = commit_lines(spark, odd)
    once = commit_rows(lines)
    twice = commit_rows(lines.unionByName(lines))
    assert rows_of(once, once.columns) == rows_of(twice, once.columns)


@settings(max_examples=50, deadline=None)
@given(st.integers(min_value=1, max_value=400), st.datetimes(min_value=dt.datetime(2020, 1, 1),
                                                            max_value=dt.datetime(2030, 1, 1)))
def test_window_spans_num_days(num_days, until):
    since, upto = window(since=dt.datetime(1999, 1, 1), until=until, num_days=num_days)
    a = dt.datetime.strptime(since, "%Y-%m-%dT%H:%M:%SZ")
    b = dt.datetime.strptime(upto, "%Y-%m-%dT%H:%M:%SZ")
    assert b - a == dt.timedelta(days=num_days)


def test_window_without_days_keeps_given_dates():
    assert window(dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), num_days=0) == (
        "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 10 * 24 * 4), st.sampled_from(["open", "closed"])),
                min_size=1, max_size=25))
def test_snapshots_equal_latest_revision_per_date(spark, revisions):
    """Random revision times on a 15-minute grid (so many fall exactly on midnight)."""
    from forgelake.operators.issues import snapshots
    base = dt.datetime(2024, 1, 1)
    rows = {}
    for issue, quarter, state in revisions:
        ts = base + dt.timedelta(minutes=15 * quarter)
        rows[(str(issue), ts)] = state
    df = spark.createDataFrame(
        [(i, 1, s, base, t, None, "o/a") for (i, t), s in rows.items()],
        "id string, number bigint, state string, created_at timestamp_ntz, updated_at timestamp_ntz, "
        "closed_at timestamp_ntz, repo string")
    start, end = dt.date(2024, 1, 1), dt.date(2024, 1, 12)
    fast = {(r.id, r.date, r.updated_at, r.state) for r in snapshots(df, start, end).collect()}
    slow = set()
    day = start
    while day <= end:
        cutoff = dt.datetime.combine(day, dt.time())
        latest = {}
        for (i, t), s in rows.items():
            if t <= cutoff and (i not in latest or t > latest[i][0]):
                latest[i] = (t, s)
        slow |= {(i, day, t, s) for i, (t, s) in latest.items()}
        day += dt.timedelta(days=1)
    assert fast == slow
