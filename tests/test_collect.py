"""Collection end to end: fetch through the API source with canned pages and land by day."""

import datetime as dt
import json

from forgelake.plans import collect
from forgelake.session import new_run_dir
from tests.builders import commit_doc, issue_doc


def canned(options):
    """Made-up API answers: two commits on two days for o/a, one closed issue, 404 otherwise."""
    base = "https://api.forge.example"
    c1 = json.loads(commit_doc("a1", "o/a", 1, 1, "2024-01-01T10:00:00Z"))
    c2 = json.loads(commit_doc("a2", "o/a", 2, 2, "2024-01-02T10:00:00+02:00"))
    for c in (c1, c2):
        del c["repo"]
    i1 = json.loads(issue_doc(7, "closed", "2024-01-01T10:00:00Z", "2024-01-03T10:00:00Z", closed="2024-01-03T10:00:00Z"))
    del i1["repo"]
    pages = {f"{base}/repos/o/a/commits": [c1, c2], f"{base}/repos/o/a/issues": [i1]}

    def get(url, params, headers):
        if url not in pages:
            return 404, {}, "{}"
        return 200, {}, json.dumps(pages[url])

    return get


def test_collect_lands_documents_by_day(spark):
    repos = spark.createDataFrame([("o/a",), (" o/a ",), ("o/gone",), ("# comment",)], "line string")
    opts = {"transport": "tests.test_collect:canned"}
    root = new_run_dir(spark, "collect-test")
    since, until = collect.window(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5), num_days=0)
    commits = collect.collect_commits(spark, repos, f"{root}/commits", since, until, **opts).collect()
    assert sorted((r.day.isoformat(), json.loads(r.doc)["sha"], json.loads(r.doc)["repo"]) for r in commits) == [
        ("2024-01-01", "a1", "o/a"), ("2024-01-02", "a2", "o/a")]
    issues = collect.collect_issues(spark, repos, f"{root}/issues", since, until, **opts).collect()
    assert [(r.day.isoformat(), json.loads(r.doc)["state"]) for r in issues] == [("2024-01-03", "closed")]
    for kind in ("commits", "issues"):
        assert [r.repo for r in collect.missing_repositories(spark, f"{root}/{kind}").collect()] == ["o/gone"]
