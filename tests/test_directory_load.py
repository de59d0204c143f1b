"""Loading collector files.  All lines are made up for the tests."""

import os

from forgelake.plans.directory_load import load_directory, open_warehouse, pending_files
from forgelake.session import new_run_dir
from tests.builders import commit_doc, issue_doc


def write(root, path, docs, mode="w"):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", mode, encoding="utf-8", newline="\n") as out:
        out.writelines(f"{doc}\n" for doc in docs)


def counts(df):
    return {r.target: tuple(r)[1:] for r in df.collect()}


def test_only_new_and_changed_files_are_read_again(spark, tmp_path):
    root, wh = f"{tmp_path}/commits/zone", open_warehouse(spark, new_run_dir(spark, "warehouse"))
    day = "2024-03-01T10:00:00Z"
    write(root, "commits/2024/03/01/data.json", [commit_doc("a", "o/a", 1, 2, day), commit_doc("a", "o/a", 1, 2, day), '{"sha": "cut'])
    write(root, "commits/None/data.json", ['{"sha": "b", "commit": {}}', "carriage\rreturn"])
    write(root, "commits/2024/03/01/notes.txt", ["not a data file"])
    # Closed in the second it was opened: the open copy has the same key.
    write(root, "issues/2024/03/01/data.json", [issue_doc(5, "open", day, day), issue_doc(5, "closed", day, day, closed=day), issue_doc(5, "open", day, day)])
    assert counts(load_directory(wh, root)) == {"commits": (2, 5, 2, 2), "users": (2, 5, 2, 2), "issues": (1, 3, 0, 1)}
    assert [(r.state, r.id) for r in wh.table("issues").collect()] == [("closed", "5")]
    assert wh.table("quarantine").count() == 2
    assert pending_files(wh, root).count() == 0
    assert counts(load_directory(wh, root)) == {t: (0, 0, 0, 0) for t in ("commits", "users", "issues")}

    write(root, "commits/2024/03/01/data.json", [commit_doc("c", "o/a", 3, 2, day)], mode="a")
    write(root, "issues/2024/03/02/data.json", [issue_doc(6, "open", day, "2024-03-02T00:00:00Z")])
    assert {r.path for r in pending_files(wh, root).collect()} == {"commits/2024/03/01/data.json", "issues/2024/03/02/data.json"}
    assert counts(load_directory(wh, root)) == {"commits": (1, 4, 1, 1), "users": (1, 4, 1, 1), "issues": (1, 1, 0, 1)}


def test_an_empty_directory(spark, tmp_path):
    assert counts(load_directory(open_warehouse(spark, new_run_dir(spark, "warehouse")), str(tmp_path))) == {t: (0, 0, 0, 0) for t in ("commits", "users", "issues")}
