"""Erasing an account from all stores.  Accounts, documents and odd texts are made up for the tests."""

import json
import os

import pytest

from forgelake.functions.json_edit import members
from forgelake.plans import daily_runs, erasure as e
from forgelake.plans.raw_zone import commit_day, issue_day
from forgelake.plans.warehouse import load_batch
from forgelake.session import new_run_dir
from forgelake.sinks.raw_zone import write_daily_jsonl
from forgelake.sinks.warehouse import Warehouse, compact
from tests.builders import commit_doc, commit_path, issue_doc, issue_path, lines_df
from tests.test_daily_runs import on


def test_only_the_account_changes():
    doc = ('{ "sha":"é\\u00e9", "n": 1.50e3,\t"author" : {"login": "ann", "id": 12} ,"commit":{"author":{"name":"A \\"12\\"","email" : "a@x.example","date":"d"},'
           '"committer":{"name":"B","email":null}},"committer":{"id":123},"user":null, "message":"by 12" }')
    want = ('{ "sha":"é\\u00e9", "n": 1.50e3,\t"author" : null ,"commit":{"author":{"name":null,"email" : null,"date":"d"},'
            '"committer":{"name":"B","email":null}},"committer":{"id":123},"user":null, "message":"by 12" }')
    assert e.without_account(doc, "12") == want and e.without_account(want, "12") == want
    assert e.without_account('{"user": {"id": "12"}, "author": 12, "commit": 12}', "12") == '{"user": null, "author": 12, "commit": 12}'
    assert e.without_account("{}", "12") == "{}"
    for broken in ("[12]", '{"a": 1', '{"a" 1}', "12", ""):
        with pytest.raises(ValueError):
            list(members(broken))


def stored_bytes(root):
    root = root.removeprefix("file:")
    return {f"{folder}/{name}": open(f"{folder}/{name}", "rb").read() for folder, _, names in os.walk(root) for name in names if not name.endswith(".crc")}


def test_no_store_keeps_the_account(spark):
    date, root = "2024-05-01T01:00:00Z", new_run_dir(spark, "erasure")
    ann = json.loads(commit_doc("x", "o/a", 1, 1, date))["author"]
    hidden = commit_doc("esc", "o/a", 1, 2, date).replace('"id": 1,', '"id": "\\u0031",')
    rows = [commit_doc("a", "o/a", 1, 2, date), commit_doc("a", "o/a", 1, 2, date), commit_doc("b", "o/a", 2, 1, "2024-05-02T01:00:00Z"),
            commit_doc("c", "o/a", 2, 3, "2024-05-03T01:00:00Z"), '{"sha": "cut, ann', hidden, json.dumps({"no_sha": True, "author": ann})]
    commits = lines_df(spark, [(commit_path(date), on(1), doc) for doc in rows])
    issues = lines_df(spark, [(issue_path(date), on(1), issue_doc(7, "open", date, date)), (issue_path(date), on(1), "[1]")])
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.init()
    load_batch(wh, commits.where("doc like '%\"b\"%'"), None)
    compact(wh, "commits")  # sets a copy of the table aside
    wh.init(["users"])
    daily_runs.catch_up(wh, commits, issues)
    zones = f"{root}/raw/commits", f"{root}/raw/issues"
    for _ in range(2):  # the second write sets a copy of the first aside
        write_daily_jsonl(commits.select("doc", commit_day().alias("day")), zones[0])
        write_daily_jsonl(issues.select("doc", issue_day().alias("day")), zones[1])
    before = {r.value for r in spark.read.text(zones[0]).collect()}
    loaded = {r.sha: r for r in wh.table("commits").collect()}

    report = {r.store: tuple(r)[1:] for r in e.erase(wh, *zones, "1").collect()}
    assert report == {"raw_commits": (5, 1), "raw_issues": (1, 1), "commits": (3, 0), "users": (1, 0)}
    after = [r.value for r in spark.read.text(zones[0]).collect()]
    assert len(after) == 7 and {rows[3], rows[4]} < set(after) and len(before & set(after)) == 2
    now = {r.sha: r for r in wh.table("commits").collect()}
    assert now.keys() == loaded.keys() and now["c"] == loaded["c"] and now["a"].author_id is None and now["a"].committer_id == "2"
    assert {r.login for r in wh.table("users").collect()} == {"bo", "ci"}
    kept = stored_bytes(root)
    assert len(kept) > 20 and not [name for name, data in kept.items() if b'"login": "ann"' in data]
    for table in ("quarantine", "users", "commits"):
        for path in e._copies(spark, wh.path(table)):
            assert not [r for r in spark.read.parquet(path).collect() if "U_1" in str(r) or '"ann"' in str(r)]

    assert {r.store: r.rows_changed for r in e.erase(wh, *zones, "1").collect()} == dict.fromkeys(report, 0)
    assert {k: v for k, v in stored_bytes(root).items() if "/_erased/" not in k} == {k: v for k, v in kept.items() if "/_erased/" not in k}
    wh.init(["commits", "users"])
    load_batch(wh, commits, None)  # collected once more
    assert {r.login for r in wh.table("users").collect()} == {"bo", "ci"}
    assert wh.table("commits").where("author_id = '1' or committer_id = '1'").isEmpty() and wh.table("commits").count() == 4


def test_partitions_are_overwritten_from_themselves_without_another_copy(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "zone")
    spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "value string, day int").write.partitionBy("day").parquet(path)
    monkeypatch.setattr(e, "new_run_dir", None)
    rows = spark.read.parquet(path).where("day = 1").selectExpr("upper(value) as value", "day")
    e.overwrite_partitions(rows, path, "parquet", ["day"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [("A", 1), ("B", 1), ("c", 2)]
