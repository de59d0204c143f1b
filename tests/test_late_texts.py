"""Ties that only document texts decide.  All documents are made up for the tests."""

import datetime as dt

from forgelake.operators.commits import commit_rows
from forgelake.operators.issues import issue_rows
from forgelake.plans.warehouse import load_batch
from forgelake.session import new_run_dir
from forgelake.sinks.warehouse import Warehouse
from tests.builders import commit_doc, commit_path, issue_doc, issue_path, lines_df
from tests.helpers import rows_of

DATE, LATER = "2024-05-01T01:00:00Z", "2024-05-04T01:00:00Z"
AT = dt.datetime(2024, 5, 2)


def made_up_lines(spark):
    commits = [commit_doc("tie", "o/a", 1, 2, DATE), commit_doc("tie", "o/a", 2, 1, DATE), commit_doc("tie", "o/a", None, 3, DATE),
               commit_doc("same", "o/a", 1, 2, DATE), commit_doc("same", "o/a", 1, 2, DATE), commit_doc("repo", "o/b", 1, 2, DATE), commit_doc("repo", "o/a", 2, 2, DATE)]
    issues = [issue_doc(1, "closed", DATE, LATER, labels=["b"], closed=LATER), issue_doc(1, "closed", DATE, LATER, labels=["a"], closed=LATER),
              issue_doc(2, "open", DATE, DATE), issue_doc(2, "closed", DATE, LATER, closed=LATER)]
    return (lines_df(spark, [(commit_path(DATE), AT, d) for d in commits]), lines_df(spark, [(issue_path(DATE), AT, d) for d in issues]))


def test_texts_decide_where_all_else_is_equal(spark):
    commits, issues = made_up_lines(spark)
    wh = Warehouse(spark, new_run_dir(spark, "ties"))
    load_batch(wh, commits, issues)
    for table, want in (("commits", commit_rows(commits)), ("issues", issue_rows(issues))):
        assert rows_of(wh.table(table), want.columns) == rows_of(want, want.columns)
    assert wh.table("commits").where("sha = 'tie'").first().author_id is None  # 'null' sorts before an object
    assert {r.labels[0] for r in wh.table("issues").where("id = '1'").collect()} == {"a"}


def test_no_text_is_exchanged(spark, monkeypatch):
    commits, issues = made_up_lines(spark)
    plans = []
    monkeypatch.setattr(Warehouse, "stage", lambda self, load_id, parts: plans.append({t: df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")) for t, df in parts.items()}) or {t: 0 for t in parts})
    monkeypatch.setattr(Warehouse, "publish", lambda *a, **k: None)
    load_batch(Warehouse(spark, new_run_dir(spark, "plan")), commits.where("doc like '%same%'"), issues.where("doc like '%issue 2%'"))
    for table in ("commits", "users", "issues"):
        exchanged = [part for part in plans[0][table].split("\n\n") if "Exchange" in part.split("\n")[0]]
        assert exchanged and not any("doc#" in part for part in exchanged)
