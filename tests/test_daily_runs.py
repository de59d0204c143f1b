"""The daily job: blocked runs, what each run adds, and a stop between its steps.  All lines are made up for the tests."""

import datetime as dt

import pytest

from forgelake.plans import daily_runs as d
from forgelake.session import new_run_dir
from forgelake.sinks.warehouse import Warehouse
from tests.builders import commit_doc, commit_path, issue_doc, issue_path, lines_df

DAY = dt.date(2024, 5, 1)


def on(day, hour=3):
    return dt.datetime(2024, 5, day, hour)


def commit(sha, day, author=1, **kw):
    date = f"2024-05-{day:02}T01:00:00Z"
    return commit_path(date), on(day), commit_doc(sha, "o/a", author, author, date, **kw)


@pytest.fixture
def lines(spark):
    commits = [
        commit("a", 1), commit("a", 1), commit("b", 1),
        commit("c", 2, author=2, with_parents=False),  # no line of this run has the key, so the run is blocked
        commit("c", 3, author=2), commit("b", 3), (commit_path("2024-05-03"), on(3), '{"sha": "cut'),
        commit("d", 5),
    ]
    date = "2024-05-02T10:00:00Z"
    issues = [(issue_path(date), on(2), issue_doc(7, "closed", "2024-05-01T08:00:00Z", date, closed=date)),
              (issue_path(date), on(4), issue_doc(7, "closed", "2024-05-01T08:00:00Z", date, closed=date))]
    return lines_df(spark, commits), lines_df(spark, issues)


WANT = [  # run, commit lines, issue lines, failed checks, passed, commits, users and issues added
    (1, 3, 0, 0, True, 2, 1, 0), (2, 1, 1, 1, False, 0, 0, 2), (3, 3, 0, 0, True, 1, 1, 0), (4, 0, 1, 0, True, 0, 0, 0), (5, 1, 0, 0, True, 1, 0, 0)]


def fresh(spark):
    wh = Warehouse(spark, new_run_dir(spark, "runs"))
    wh.init()
    return wh


def log(df):
    return sorted((r[0].day, *r[1:]) for r in df.collect())


@pytest.mark.parametrize("runs_per_group", [None, 1, 2])
def test_the_log_is_the_same_however_runs_are_grouped(spark, lines, runs_per_group):
    wh = fresh(spark)
    assert log(d.catch_up(wh, *lines, runs_per_group=runs_per_group)) == WANT
    assert {r.sha for r in wh.table("commits").collect()} == {"a", "b", "c", "d"}
    assert wh.table("quarantine").count() == 1
    assert {(r.date.day, r.state) for r in wh.table("daily_issues").collect()} == {(2, "open"), (3, "closed"), (4, "closed"), (5, "closed")}
    assert {(r.login, r["count"]) for r in spark.read.parquet(f"{wh.root}/top_committers_all_time").collect()} == {("ann", 3), ("bo", 1)}
    assert log(d.catch_up(wh, *lines)) == WANT


@pytest.mark.parametrize("step", ["load_batch", "write_text_file", "added_keys"])
def test_a_stopped_job_goes_on_where_it_was(spark, lines, monkeypatch, step):
    wh = fresh(spark)

    def stop(*args, **kw):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(d, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            d.catch_up(wh, *lines)
    assert d.run_log(wh).count() == 0
    assert log(d.catch_up(wh, *lines)) == WANT


def test_a_blocked_run_is_kept_and_can_be_released(spark, lines):
    wh = fresh(spark)
    two_days = [x.where(x.written_at < dt.datetime(2024, 5, 3, tzinfo=dt.timezone.utc)) for x in lines]
    d.catch_up(wh, *two_days)
    assert wh.table("commits").where("sha = 'c'").isEmpty()
    d.release(wh, dt.date(2024, 5, 2))
    assert wh.table("commits").where("sha = 'c'").count() == 1
    assert log(d.run_log(wh))[1] == (2, 1, 1, 1, True, 1, 1, 2)
    with pytest.raises(ValueError):
        d.release(wh, dt.date(2024, 5, 2))


def test_a_run_that_got_more_lines_is_taken_again(spark, lines):
    wh = fresh(spark)
    part = lines[0].where(lines[0].doc.contains('"sha": "a"'))
    assert log(d.catch_up(wh, part, lines[1].limit(0))) == [(1, 2, 0, 0, True, 1, 1, 0)]
    assert log(d.catch_up(wh, *lines)) == WANT


def test_nothing_collected(spark, lines):
    assert d.catch_up(fresh(spark), lines[0].limit(0), lines[1].limit(0)).count() == 0
