"""Small made-up raw lines for tests: commit and issue documents as JSON text.

All accounts, repositories and times here are invented for the tests.
"""

import datetime as dt
import json

from forgelake.schemas import LINES


def account(uid, login, kind="User"):
    return {"login": login, "id": uid, "node_id": f"U_{uid}", "avatar_url": f"https://avatars.forge.example/u/{uid}",
            "gravatar_id": "", "url": f"https://api.forge.example/users/{login}",
            "html_url": f"https://forge.example/{login}", "type": kind, "site_admin": False}


ACCOUNTS = {1: account(1, "ann"), 2: account(2, "bo"), 3: account(3, "ci", "Bot"), 9: account(9, "web-flow")}


def commit_doc(sha, repo, author, committer, committer_date, author_date=None, with_parents=True):
    doc = {"sha": sha, "node_id": f"C_{sha}",
           "commit": {"author": {"name": "a", "email": "a@forge.example", "date": author_date or committer_date},
                      "committer": {"name": "c", "email": "c@forge.example", "date": committer_date},
                      "message": "change", "tree": {"sha": "t"}, "comment_count": 0},
           "url": f"https://api.forge.example/repos/{repo}/commits/{sha}",
           "author": ACCOUNTS.get(author), "committer": ACCOUNTS.get(committer), "repo": repo}
    if with_parents:
        doc["parents"] = [{"sha": "p"}]
    return json.dumps(doc)


def issue_doc(iid, state, created, updated, labels=None, closed=None, repo="o/a", number=None, drop_labels=False):
    doc = {"url": f"https://api.forge.example/repos/{repo}/issues/{iid}", "repository_url": f"https://api.forge.example/repos/{repo}",
           "id": iid, "node_id": f"I_{iid}", "number": number or iid, "title": f"issue {iid}", "user": ACCOUNTS[1],
           "labels": [{"id": i, "name": n, "color": "fff"} for i, n in enumerate(labels or [])],
           "state": state, "locked": False, "comments": 0, "created_at": created, "updated_at": updated,
           "closed_at": closed, "author_association": "MEMBER", "body": None, "repo": repo}
    if drop_labels:
        del doc["labels"]
    return json.dumps(doc)


def lines_df(spark, rows):
    """``rows``: (path, written_at naive UTC datetime, doc)."""
    data = [(p, w.replace(tzinfo=dt.timezone.utc), d) for p, w, d in rows]
    return spark.createDataFrame(data, LINES)


def commit_path(date_text):
    return "commits/" + date_text[:10].replace("-", "/") + "/data.json"


def issue_path(date_text):
    return "issues/" + date_text[:10].replace("-", "/") + "/data.json"
