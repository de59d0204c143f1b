"""Keyed loads: idempotence, dry runs, null keys, fetched-over-copy, late revisions."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from forgelake.operators.issues import snapshots
from forgelake.plans.warehouse import load_batch, resume
from forgelake.session import new_run_dir
from forgelake.sinks.warehouse import Warehouse
from tests.builders import commit_doc, commit_path, issue_doc, issue_path, lines_df

W1 = dt.datetime(2024, 1, 6)
W2 = dt.datetime(2024, 2, 6)


@pytest.fixture
def wh(spark):
    w = Warehouse(spark, new_run_dir(spark, f"test-{uuid.uuid4().hex[:6]}"))
    w.init()
    return w


def _commits(spark):
    """Two made-up commits and one cut-off line (deliberately damaged for the test)."""
    docs = [commit_doc("a", "o/a", 1, 1, "2024-01-01T10:00:00Z"), commit_doc("b", "o/a", 2, 9, "2024-01-02T10:00:00Z")]
    return lines_df(spark, [(commit_path("2024-01-01"), W1, d) for d in docs] + [(commit_path("2024-01-01"), W1, "{cut")])


def _issues(spark):
    docs = [issue_doc(1, "closed", "2024-01-01T10:00:00Z", "2024-01-03T10:00:00Z", ["bug"], "2024-01-03T10:00:00Z")]
    return lines_df(spark, [(issue_path("2024-01-03"), W1, d) for d in docs])


def counts(df):
    return {r.target: (r.files_read, r.lines_staged, r.quarantined, r.rows_inserted) for r in df.collect()}


def test_second_load_inserts_nothing(spark, wh):
    first = counts(load_batch(wh, _commits(spark), _issues(spark)))
    assert first == {"commits": (1, 3, 1, 2), "users": (1, 3, 1, 3), "issues": (1, 1, 0, 2)}
    second = counts(load_batch(wh, _commits(spark), _issues(spark)))
    assert {t: c[3] for t, c in second.items()} == {"commits": 0, "users": 0, "issues": 0}
    assert wh.table("commits").count() == 2 and wh.table("users").count() == 3 and wh.table("issues").count() == 2
    assert wh.table("quarantine").count() == 1


def test_dry_run_writes_nothing(spark, wh):
    out = counts(load_batch(wh, _commits(spark), _issues(spark), commit=False))
    assert out["commits"][3] == 2
    assert wh.table("commits").count() == 0 and wh.table("issues").count() == 0


def test_stored_user_keeps_old_login(spark, wh):
    load_batch(wh, _commits(spark), None)
    renamed = commit_doc("c", "o/a", 1, 1, "2024-02-01T10:00:00Z").replace('"login": "ann"', '"login": "ann2"')
    load_batch(wh, lines_df(spark, [(commit_path("2024-02-01"), W2, renamed)]), None)
    assert [r.login for r in wh.table("users").where("id = '1'").collect()] == ["ann"]


def test_null_key_raises_before_writing(spark, wh):
    bad = spark.createDataFrame([(None, "n", None, None, "o/a", None)],
                                "sha string, node_id string, author_id string, created_at timestamp_ntz, repo string, committer_id string")
    with pytest.raises(ValueError):
        wh.insert_new("commits", bad)
    assert wh.table("commits").count() == 0


def test_fetched_revision_replaces_an_earlier_copy(spark, wh):
    # Run 1 only sees the issue closed; its synthetic open copy is stored.
    closed = issue_doc(5, "closed", "2024-01-01T10:00:00Z", "2024-01-02T10:00:00Z", [], "2024-01-02T10:00:00Z")
    load_batch(wh, None, lines_df(spark, [(issue_path("2024-01-02"), W1, closed)]))
    # A late line brings the revision fetched at creation, same key as the copy.
    first = issue_doc(5, "open", "2024-01-01T10:00:00Z", "2024-01-01T10:00:00Z", ["triage"])
    load_batch(wh, None, lines_df(spark, [(issue_path("2024-01-01"), W2, first)]))
    rows = {(r.state, r.updated_at): r.labels for r in wh.table("issues").collect()}
    assert rows == {("closed", dt.datetime(2024, 1, 2, 10)): [None], ("open", dt.datetime(2024, 1, 1, 10)): ["triage"]}


def test_late_revision_gives_two_rows_unless_dates_are_replaced(spark, wh):
    early = issue_doc(6, "open", "2024-01-01T10:00:00Z", "2024-01-01T10:00:00Z")
    late = issue_doc(6, "closed", "2024-01-01T10:00:00Z", "2024-01-03T10:00:00Z", closed="2024-01-03T10:00:00Z")
    start, end = dt.date(2024, 1, 5), dt.date(2024, 1, 5)
    load_batch(wh, None, lines_df(spark, [(issue_path("2024-01-01"), W1, early)]))
    wh.insert_new("daily_issues", snapshots(wh.table("issues"), start, end))
    load_batch(wh, None, lines_df(spark, [(issue_path("2024-01-03"), W2, late)]))
    wh.insert_new("daily_issues", snapshots(wh.table("issues"), start, end))
    assert sorted(r.state for r in wh.table("daily_issues").collect()) == ["closed", "open"]
    wh.replace_dates(snapshots(wh.table("issues"), start, end))
    assert [r.state for r in wh.table("daily_issues").collect()] == ["closed"]


def test_resume_after_stop_equals_one_load(spark, wh):
    docs = [(commit_path("2024-01-01"), dt.datetime(2024, 1, d, 5), commit_doc(f"s{d}", "o/a", 1, 1, "2024-01-01T10:00:00Z"))
            for d in range(1, 6)]
    lines = lines_df(spark, docs)
    issues = lines_df(spark, [(issue_path("2024-01-01"), dt.datetime(2024, 1, 2), issue_doc(1, "open", "2024-01-01T00:00:00Z",
                                                                                            "2024-01-01T00:00:00Z"))])
    assert resume(wh, lines, issues, stop_after=dt.date(2024, 1, 2)) == 2
    assert wh.table("commits").count() == 2
    again = Warehouse(spark, wh.root)
    assert resume(again, lines, issues) == 3
    assert resume(again, lines, issues) == 0
    assert again.table("commits").count() == 5
    assert again.table("commits").where(F.col("sha") == "s1").count() == 1


def test_compaction_keeps_rows(spark, wh):
    from forgelake.sinks.warehouse import compact
    load_batch(wh, _commits(spark), _issues(spark))
    more = commit_doc("z", "o/a", 1, 1, "2024-03-01T10:00:00Z")
    load_batch(wh, lines_df(spark, [(commit_path("2024-03-01"), W2, more)]), None)
    before = sorted(tuple(r) for r in wh.table("commits").collect())
    compact(wh, "commits", files=2)
    assert sorted(tuple(r) for r in wh.table("commits").collect()) == before
    again = commit_doc("a", "o/a", 1, 1, "2024-01-01T10:00:00Z")
    assert counts(load_batch(wh, lines_df(spark, [(commit_path("2024-01-01"), W2, again)]), None))["commits"][3] == 0


def test_custom_script_loads_once_and_sees_stored_tables(spark, wh):
    from forgelake.plans.custom_load import COMMITS_SINCE_SCRIPT, load_with_script
    lines = _commits(spark)
    assert load_with_script(wh, lines, COMMITS_SINCE_SCRIPT, "commits", {"since": dt.date(2024, 1, 2)}) == 1
    assert load_with_script(wh, lines, COMMITS_SINCE_SCRIPT, "commits", {"since": dt.date(2024, 1, 1)}) == 1
    assert load_with_script(wh, lines, COMMITS_SINCE_SCRIPT, "commits", {"since": dt.date(2024, 1, 1)}) == 0
    # A script may read stored rows: copy every stored commit's committer as a user row.
    users_script = """
        SELECT DISTINCT 'login-' || committer_id AS login, committer_id AS id, NULL AS node_id, NULL AS avatar_url,
               NULL AS url, 'User' AS type, NULL AS user_view_type, 'false' AS site_admin
        FROM commits WHERE committer_id IS NOT NULL
    """
    assert load_with_script(wh, lines, users_script, "users") == 2
    with pytest.raises(ValueError, match="lacks columns"):
        load_with_script(wh, lines, "SELECT 1 AS sha", "commits")


def test_replacing_dates_touches_only_those_dates(spark, wh):
    from forgelake.sinks.files import list_names
    from forgelake.sinks.warehouse import compact
    early = issue_doc(9, "open", "2024-01-01T10:00:00Z", "2024-01-01T10:00:00Z")
    late = issue_doc(9, "closed", "2024-01-01T10:00:00Z", "2024-01-05T10:00:00Z", closed="2024-01-05T10:00:00Z")
    load_batch(wh, None, lines_df(spark, [(issue_path("2024-01-01"), W1, early)]))
    wh.insert_new("daily_issues", snapshots(wh.table("issues"), dt.date(2024, 1, 2), dt.date(2024, 1, 8)))
    before = sorted(list_names(spark, wh.path("daily_issues")))
    assert [n for n in before if n.startswith("date=")] == [f"date=2024-01-0{d}" for d in range(2, 9)]
    load_batch(wh, None, lines_df(spark, [(issue_path("2024-01-05"), W2, late)]))
    wh.replace_dates(snapshots(wh.table("issues"), dt.date(2024, 1, 6), dt.date(2024, 1, 8)))
    got = {(r.date.day, r.state) for r in wh.table("daily_issues").collect()}
    assert got == {(2, "open"), (3, "open"), (4, "open"), (5, "open"), (6, "closed"), (7, "closed"), (8, "closed")}
    compact(wh, "daily_issues", files=2)
    assert {(r.date.day, r.state) for r in wh.table("daily_issues").collect()} == got
