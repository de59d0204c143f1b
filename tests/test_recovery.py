"""Loads and streams lose nothing across restarts, shared warehouses and odd input."""

import datetime as dt
import json

import pytest

from forgelake.functions.dates import local_ts
from forgelake.operators.issues import issue_rows, parse_issues
from forgelake.operators.stats import exact_percentiles
from forgelake.plans.custom_load import load_with_script
from forgelake.plans.leaderboard import materialize
from forgelake.plans.quality import run_file_validation, run_repository_validation
from forgelake.plans.warehouse import resume
from forgelake.session import new_run_dir
from forgelake.sinks.files import mkdirs
from forgelake.sinks.raw_zone import write_daily_jsonl
from forgelake.sinks.warehouse import Warehouse
from forgelake.sources.raw_zone import read_collector_zone, read_daily_jsonl
from tests.builders import commit_doc, commit_path, issue_doc, issue_path, lines_df

DAY = "2024-01-01"
RUN = dt.datetime(2024, 1, 2, 1)
CUT_OFF = '{"sha": "cut'  # deliberately damaged text, made up for the test


def commit(sha, written=RUN):
    return commit_path(DAY), written, commit_doc(sha, "o/a", 1, 1, f"{DAY}T10:00:00Z")


def drop(folder, df, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_a_run_that_gets_more_lines_is_loaded_again(spark):
    wh = Warehouse(spark, new_run_dir(spark, "half"))
    wh.init()
    issues = lines_df(spark, [(issue_path(DAY), RUN, issue_doc(1, "open", f"{DAY}T08:00:00Z", f"{DAY}T08:00:00Z"))])
    assert resume(wh, lines_df(spark, [commit("a")]), issues) == 1
    more = lines_df(spark, [commit("a"), commit("b", RUN + dt.timedelta(hours=9))])
    assert resume(wh, more, issues) == 1
    assert resume(wh, more, issues) == 0
    assert wh.table("commits").count() == 2


def test_null_keys_of_a_script_are_an_error(spark):
    wh = Warehouse(spark, new_run_dir(spark, "null-key"))
    wh.init()
    script = """SELECT CAST(NULL AS STRING) AS sha, 'n' AS node_id, '1' AS author_id,
                       CAST(NULL AS TIMESTAMP_NTZ) AS created_at, 'o/a' AS repo, '1' AS committer_id FROM staging"""
    with pytest.raises(ValueError, match="null key"):
        load_with_script(wh, lines_df(spark, [commit("a")]), script, "commits")


def test_objects_with_a_mistyped_field_are_objects(spark):
    doc = json.loads(issue_doc(1, "open", f"{DAY}T08:00:00Z", f"{DAY}T08:00:00Z"))
    rows = [json.dumps(doc | {"comments": "3", "locked": "false"}), json.dumps(doc | {"id": "2", "labels": "bug"}), "[1]", "7", '{"id": 1']
    lines = lines_df(spark, [(issue_path(DAY), RUN, r) for r in rows])
    assert [r.reason for r in parse_issues(lines).collect()] == [None, None, "not_json", "not_json", "not_json"]
    got = {r.id: (r.comments, r.locked) for r in issue_rows(lines).collect()}
    assert got["1"] == (3, False)


def test_partial_dates_are_not_times(spark):
    df = spark.createDataFrame([("2024",), ("2024-01",), ("2024-01-02",), ("2024-01-02T03:04:05Z",)], "t string")
    assert [r.t is not None for r in df.select(local_ts("t").alias("t")).collect()] == [False, False, True, True]


def test_percentiles_do_not_depend_on_exchange_reuse(spark):
    rows = [(g, 0.0 if i % 3 else i * 0.37 - 20) for g in ("a", None, "b") for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = []
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        got.append(sorted(map(str, exact_percentiles(df, ["g"], "v", {"p10": 0.1, "p90": 0.9}).collect())))
    spark.conf.unset("spark.sql.exchange.reuse")
    assert got[0] == got[1] and len(got[0]) == 3


def test_an_empty_zone_reads_as_no_rows_and_roots_may_repeat_a_folder_name(spark, tmp_path):
    path = new_run_dir(spark, "quiet")
    write_daily_jsonl(spark.createDataFrame([], "doc string, day date"), path)
    assert read_daily_jsonl(spark, path).count() == 0
    file = tmp_path / "commits" / "raw" / "commits" / "2024" / "01" / "01" / "data.json"
    file.parent.mkdir(parents=True)
    file.write_text("{}\n")
    (row,) = read_collector_zone(spark, f"file://{tmp_path}/commits/raw", "commits").collect()
    assert row.path == "commits/2024/01/01/data.json"


def test_a_stored_result_can_be_stored_again(spark):
    path = new_run_dir(spark, "board")
    for n in (2, 3):
        assert materialize(spark.range(n), "board", as_table=True, path=path).count() == n


def test_checks_of_files_and_repositories_raise_with_every_failure(spark, tmp_path):
    lines = lines_df(spark, [(commit_path(DAY), RUN, '{"sha": "a"}')])
    lines.write.parquet(f"{tmp_path}/commit_lines.parquet")
    lines_df(spark, [("repositories/data.json", RUN, '{"id": 1, "name": "a", "full_name": "o/a"}')]).write.parquet(f"{tmp_path}/repo_lines.parquet")
    with pytest.raises(ValueError, match=commit_path(DAY)):
        run_file_validation(spark, str(tmp_path), RUN.date())
    with pytest.raises(ValueError, match=commit_path(DAY)):
        run_file_validation(spark, str(tmp_path), [commit_path(DAY), "commits/None/data.json", "notes.txt"])
    assert run_file_validation(spark, str(tmp_path), ["commits/1999/01/01/data.json"]).count() == 0
    with pytest.raises(ValueError, match="owner, private"):
        run_repository_validation(spark, str(tmp_path))
