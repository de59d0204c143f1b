"""Jobs that store files or tables, held against plain readings of the same lines in Python."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from forgelake.plans import custom_load, issues, quality, raw_zone, warehouse
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


def lines(tables, name):
    """Each line's text and its object, or None where it isn't one."""
    out = []
    for doc in pq.read_table(f"{tables}/{name}.parquet")["doc"].to_pylist():
        try:
            value = json.loads(doc)
        except ValueError:
            value = None
        out.append((doc, value if isinstance(value, dict) else None))
    return out


def day(text):
    return text[:10] if text and text[8:10] <= "28" or text and "T25" not in text else None


def committed(value):
    return ((value or {}).get("commit") or {}).get("committer", {}).get("date")


def test_landed_zones_hold_every_line_under_its_day(spark, tables):
    got = Counter((str(r.day) if r.day else None, r.doc) for r in raw_zone.land_commit_files(spark, tables).collect())
    assert got == Counter((day(committed(v)), doc) for doc, v in lines(tables, "commit_lines"))
    got = Counter((str(r.day) if r.day else None, r.doc) for r in raw_zone.land_issue_files(spark, tables).collect())
    assert got == Counter((day((v or {}).get("updated_at")), doc) for doc, v in lines(tables, "issue_lines"))
    got = Counter(r.doc for r in raw_zone.write_repository_file(spark, tables).collect())
    assert got == Counter(doc for doc, _ in lines(tables, "repo_lines"))


def test_an_inferred_schema_has_a_dotted_column_for_each_field(spark, tables):
    found = raw_zone.infer_schema_scan(spark, tables)
    held = lines(tables, "commit_lines")
    assert {"sha", "commit.author.date", "commit.committer.email", "parents", "author.login"} <= set(found.columns)
    assert found.count() == len(held)
    assert Counter(r[0] for r in found.select("`commit.committer.date`").collect()) == Counter(committed(v) for _, v in held)


def test_an_export_splits_all_objects_and_drops_the_target(spark, tables):
    rows = raw_zone.train_test_split_export(spark, tables).collect()
    objects = [v for _, v in lines(tables, "commit_lines") if v is not None]
    assert Counter(r.sha for r in rows) == Counter(v.get("sha") for v in objects)
    assert sum(r.split == "train" for r in rows) == int(0.8 * len(objects))
    assert all(r.repo is None for r in rows if r.split == "test") and all(r.repo for r in rows if r.split == "train")


def test_a_stored_validation_report_is_replaced(spark, tables, tmp_path):
    for _ in range(2):
        report = quality.validation_report(spark, tables, f"{tmp_path}/report").collect()
    seen = {("repositories", "repositories/data.json"): set().union(*[v.keys() for _, v in lines(tables, "repo_lines") if v])}
    paths = pq.read_table(f"{tables}/commit_lines.parquet")["path"].to_pylist()
    for path, (_, v) in zip(paths, lines(tables, "commit_lines")):
        if "None" not in path:
            seen.setdefault(("commits", path), set()).update(v or {})
    need = {"commits": ["sha", "parents", "commit", "committer", "author"], "repositories": ["id", "name", "full_name", "private", "owner"]}
    assert {tuple(r) for r in report} == {(suite, batch, key, key in keys) for (suite, batch), keys in seen.items() for key in need[suite]}
    assert len(report) == 5 * len(seen)


def test_loads_repeat_resume_and_start_afresh(spark, tables):
    shas = {v["sha"] for _, v in lines(tables, "commit_lines") if v and v.get("sha") and day(committed(v))}
    again = {r.target: tuple(r)[1:] for r in warehouse.reload_same_batch(spark, tables).collect()}
    assert again["commits"][0] == len(shas)
    assert all(second == 0 and after == first for first, second, after in again.values())
    resumed = {r.target: r.rows for r in warehouse.resume_load(spark, tables).collect()}
    assert resumed == {target: first for target, (first, _, _) in again.items()}
    emptied = {r.table: (r.rows_before, r.rows_after) for r in warehouse.init_warehouse(spark, tables).collect()}
    assert emptied == {**{target: (first, 0) for target, (first, _, _) in again.items()}, "daily_issues": (0, 0)}


def test_a_snapshot_rerun_keeps_or_replaces_rows(spark, tables):
    kept = issues.snapshot_late_revision_rerun(spark, tables).collect()
    replaced = issues.snapshot_overwrite_rerun(spark, tables).collect()
    assert {tuple(r) for r in replaced} <= {tuple(r) for r in kept}
    one = Counter((r.id, r.date) for r in replaced)
    assert set(one.values()) == {1} and one.keys() == {(r.id, r.date) for r in kept}


def test_a_script_loads_commits_since_a_day(spark, tables):
    got = {r.sha for r in custom_load.custom_load_script(spark, tables).collect()}
    assert got == {v["sha"] for _, v in lines(tables, "commit_lines") if v and v.get("sha") and (day(committed(v)) or "") >= "2024-06-01"}
