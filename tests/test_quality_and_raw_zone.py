"""Batch checks, raw-zone round trips and the REST source with canned pages."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forgelake.operators.quality import raise_on_failures
from forgelake.plans.quality import commit_batch_report, files_written_on, repository_report
from forgelake.plans.raw_zone import commit_day
from forgelake.session import new_run_dir
from forgelake.sinks.raw_zone import write_daily_jsonl
from forgelake.sources.raw_zone import read_daily_jsonl
from tests.builders import commit_doc, lines_df

W = dt.datetime(2024, 1, 6)


def test_null_author_everywhere_still_passes(spark):
    # 'author' is present with a null value on every line of the day: the key exists.
    docs = [commit_doc("a", "o/a", None, 1, "2024-01-01T10:00:00Z")]
    report = commit_batch_report(lines_df(spark, [("commits/2024/01/01/data.json", W, d) for d in docs]))
    assert {r.column: r.success for r in report.collect()} == {
        "sha": True, "parents": True, "commit": True, "committer": True, "author": True}


def test_day_without_parents_fails_alone(spark):
    rows = [("commits/2024/01/01/data.json", W, commit_doc("a", "o/a", 1, 1, "2024-01-01T10:00:00Z")),
            ("commits/2024/01/02/data.json", W, commit_doc("b", "o/a", 1, 1, "2024-01-02T10:00:00Z", with_parents=False)),
            # Cut-off JSON text, made up for the test.
            ("commits/2024/01/03/data.json", W, '{"sha": "cut'),
            ("commits/None/data.json", W, commit_doc("c", "o/a", 1, 1, "2024-01-02T10:00:00Z"))]
    report = commit_batch_report(lines_df(spark, rows))
    failed = sorted((r.path, r.column) for r in report.where(~F.col("success")).collect())
    assert failed == [("commits/2024/01/02/data.json", "parents")] + [
        ("commits/2024/01/03/data.json", c) for c in sorted(["sha", "parents", "commit", "committer", "author"])]
    with pytest.raises(ValueError, match="2024/01/02"):
        raise_on_failures(report, "path", "commit batches")


def test_file_list_matching_nothing_passes(spark):
    rows = [("commits/2024/01/01/data.json", W, commit_doc("a", "o/a", 1, 1, "2024-01-01T10:00:00Z"))]
    lines = lines_df(spark, rows)
    listed = files_written_on(lines, dt.date(2030, 1, 1))
    report = commit_batch_report(lines.join(listed, "path", "left_semi"))
    assert report.count() == 0
    raise_on_failures(report, "path", "commit batches")


def test_empty_repository_file_fails_every_check(spark):
    report = repository_report(lines_df(spark, []))
    assert sorted((r.column, r.success) for r in report.collect()) == sorted(
        (c, False) for c in ["id", "name", "full_name", "private", "owner"])


def test_daily_zone_round_trip_keeps_every_line(spark):
    # Repeats, an impossible date, cut-off text and a non-document line, all made up for the test.
    docs = [commit_doc("a", "o/a", 1, 1, "2024-01-01T10:00:00Z"), commit_doc("a", "o/a", 1, 1, "2024-01-01T10:00:00Z"),
            commit_doc("b", "o/a", 1, 1, "2024-02-30T10:00:00Z"), '{"sha": "cut', '{"sha": "nodate"}',
            "line with trailing blanks   "]
    lines = lines_df(spark, [("x", W, d) for d in docs])
    dest = f"{new_run_dir(spark, 'zone')}/commits"
    write_daily_jsonl(lines.select("doc", commit_day().alias("day")), dest, partitions=3)
    back = Counter((r.day, r.doc) for r in read_daily_jsonl(spark, dest).collect())
    want = Counter([(dt.date(2024, 1, 1), docs[0])] * 2 + [(None, d) for d in docs[2:]])
    assert back == want
    # A second write replaces the zone only after it is complete; the old copy is set aside.
    write_daily_jsonl(lines.limit(1).select("doc", commit_day().alias("day")), dest)
    assert read_daily_jsonl(spark, dest).count() == 1


# -- REST source with a canned transport ------------------------------------------------

def canned_transport(options):
    """Made-up pages: o/two has two linked pages, o/empty none, o/gone answers 404."""
    base = options["base_url"]
    pages = {
        f"{base}/repos/o/two/commits": (200, {"Link": f'<{base}/repos/o/two/commits?page=2>; rel="next"'},
                                        [{"sha": "1"}, {"sha": "2"}]),
        f"{base}/repos/o/two/commits?page=2": (200, {}, [{"sha": "3"}]),
        f"{base}/repos/o/empty/commits": (200, {}, []),
        f"{base}/repos/o/two": (200, {}, {"id": 1, "full_name": "o/two"}),
    }

    def get(url, params, headers):
        status, hdrs, body = pages.get(url, (404, {}, {"message": "Not Found"}))
        return status, hdrs, json.dumps(body)

    return get


def _read(spark, kind, repos, **options):
    from forgelake.session import ship_package
    from forgelake.sources.forge_api import register
    ship_package(spark)
    register(spark)
    reader = (spark.read.format("forge_api").option("kind", kind).option("repos", repos)
              .option("transport", "tests.test_quality_and_raw_zone:canned_transport")
              .option("base_url", "https://api.forge.example"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def test_rest_source_pages_and_missing(spark):
    from forgelake.session import ship_package
    ship_package(spark)
    rows = _read(spark, "commits", "o/two,o/empty,o/gone").collect()
    docs = sorted(json.loads(r.doc)["sha"] for r in rows)
    assert docs == ["1", "2", "3"]
    assert {json.loads(r.doc)["repo"] for r in rows} == {"o/two"}
    single = _read(spark, "repos", "o/two").collect()
    assert [json.loads(r.doc)["full_name"] for r in single] == ["o/two"]
    with pytest.raises(Exception, match="404"):
        _read(spark, "commits", "o/gone", missing="fail").collect()


def test_collector_layout_reads_as_lines(spark, tmp_path):
    from forgelake.plans.quality import commit_batch_report
    from forgelake.sources.raw_zone import read_collector_zone
    day = tmp_path / "commits" / "2024" / "01" / "01"
    day.mkdir(parents=True)
    (day / "data.json").write_text(commit_doc("a", "o/a", 1, 1, "2024-01-01T10:00:00Z") + "\n"
                                   + commit_doc("b", "o/a", 1, 1, "2024-01-01T11:00:00Z") + "\n")
    none = tmp_path / "commits" / "None"
    none.mkdir(parents=True)
    (none / "data.json").write_text('{"sha": "n"}\n')
    (tmp_path / "commits" / "notes.txt").write_text("not a batch\n")
    lines = read_collector_zone(spark, str(tmp_path), "commits")
    got = sorted((r.path, r.doc[:12]) for r in lines.collect())
    assert [p for p, _ in got] == ["commits/2024/01/01/data.json"] * 2 + ["commits/None/data.json"]
    assert lines.where("written_at is null").count() == 0
    assert commit_batch_report(lines).where("success").count() == 5


def test_flatten_expands_structs_and_keeps_arrays(spark):
    from forgelake.plans.raw_zone import flatten
    df = spark.createDataFrame([((1, ("x", 2)), [1, 2], "s")], "a struct<b:int, c:struct<d:string, e:int>>, f array<int>, g string")
    out = flatten(df)
    assert out.columns == ["a.b", "a.c.d", "a.c.e", "f", "g"]
    assert tuple(out.first()) == (1, "x", 2, [1, 2], "s")


def test_inferred_scan_stacks_files_by_column_name(spark):
    from forgelake.plans.raw_zone import commit_day, flatten
    from forgelake.sinks.raw_zone import write_daily_jsonl
    a = commit_doc("a", "o/a", 1, 1, "2024-01-01T10:00:00Z")
    b = commit_doc("b", "o/a", 1, 1, "2024-01-02T10:00:00Z", with_parents=False)
    zone = f"{new_run_dir(spark, 'infer')}/commits"
    # The third line is cut-off JSON text, made up for the test.
    write_daily_jsonl(lines_df(spark, [("x", W, a), ("x", W, b), ("x", W, '{"sha": "cut')]).select(
        "doc", commit_day().alias("day")), zone)
    out = flatten(spark.read.option("mode", "PERMISSIVE").json(zone).drop("year", "month", "day"))
    rows = {r["sha"]: r for r in out.collect()}
    assert "commit.committer.date" in out.columns and "_corrupt_record" in out.columns
    assert rows["b"]["parents"] is None and rows["a"]["parents"] is not None
    assert rows[None]["_corrupt_record"] == '{"sha": "cut'
