"""Document schemas (the fields the jobs read) and warehouse table schemas.

Numeric ids are read as text: the warehouse stores ids as decimal strings, and
reading a JSON integer into a string column keeps its digits exactly.
"""

from pyspark.sql import types as T

CORRUPT = "_corrupt"

_S = T.StringType()


def _struct(*names: str, **typed: T.DataType) -> T.StructType:
    fields = [T.StructField(n, _S) for n in names]
    fields += [T.StructField(n, t) for n, t in typed.items()]
    return T.StructType(fields)


#: An account object nested in commits and issues.  ``site_admin`` is read as
#: text so a JSON boolean becomes 'true' or 'false'.
ACCOUNT = _struct("login", "id", "node_id", "avatar_url", "url", "type", "user_view_type", "site_admin")

#: The part of a commit document the loads read.
COMMIT_DOC = T.StructType([
    T.StructField("sha", _S),
    T.StructField("node_id", _S),
    T.StructField("repo", _S),
    T.StructField("commit", T.StructType([
        T.StructField("author", _struct("name", "email", "date")),
        T.StructField("committer", _struct("name", "email", "date")),
    ])),
    T.StructField("author", ACCOUNT),
    T.StructField("committer", ACCOUNT),
    T.StructField(CORRUPT, _S),
])

#: As ``COMMIT_DOC``, with the commit's message.
COMMIT_MESSAGE_DOC = T.StructType([
    f if f.name != "commit" else T.StructField("commit", T.StructType([*f.dataType.fields, T.StructField("message", _S)]))
    for f in COMMIT_DOC.fields])

#: Only the committer date of a commit document, for day keys.
COMMITTER_DATE_DOC = T.StructType([
    T.StructField("commit", T.StructType([T.StructField("committer", _struct("date"))])),
    T.StructField(CORRUPT, _S),
])

#: Only the update time of an issue document, for day keys.
UPDATED_AT_DOC = _struct("updated_at", CORRUPT)

#: The part of an issue document the loads read.
#: Scalars are read as text and cast, so a count written as ``"3"`` is still a count.
ISSUE_DOC = T.StructType([
    T.StructField("url", _S),
    T.StructField("repository_url", _S),
    T.StructField("id", _S),
    T.StructField("node_id", _S),
    T.StructField("number", _S),
    T.StructField("title", _S),
    T.StructField("labels", T.ArrayType(_struct("name"))),
    T.StructField("state", _S),
    T.StructField("locked", _S),
    T.StructField("comments", _S),
    T.StructField("created_at", _S),
    T.StructField("updated_at", _S),
    T.StructField("closed_at", _S),
    T.StructField("author_association", _S),
    T.StructField("pull_request", _struct("url", "merged_at")),
    T.StructField("repo", _S),
    T.StructField(CORRUPT, _S),
])

#: The part of a repository document the catalog reads.
REPO_DOC = T.StructType([
    T.StructField("id", _S),
    T.StructField("name", _S),
    T.StructField("full_name", _S),
    T.StructField("owner", _struct("login")),
    T.StructField("private", T.BooleanType()),
    T.StructField("fork", T.BooleanType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("language", _S),
    T.StructField("stargazers_count", T.LongType()),
    T.StructField("created_at", _S),
    T.StructField("pushed_at", _S),
    T.StructField(CORRUPT, _S),
])

#: Raw line tables: one JSON document per row, the file it was appended to and when.
LINES = T.StructType([
    T.StructField("path", _S),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("doc", _S),
])

COMMITS = T.StructType([
    T.StructField("sha", _S), T.StructField("node_id", _S), T.StructField("author_id", _S),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("repo", _S),
    T.StructField("committer_id", _S),
])

USERS = _struct("login", "id", "node_id", "avatar_url", "url", "type", "user_view_type", "site_admin")

ISSUES = T.StructType([
    T.StructField("url", _S), T.StructField("repository_url", _S), T.StructField("id", _S),
    T.StructField("node_id", _S), T.StructField("number", T.LongType()), T.StructField("title", _S),
    T.StructField("labels", T.ArrayType(_S, True)), T.StructField("state", _S),
    T.StructField("locked", T.BooleanType()), T.StructField("comments", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("closed_at", T.TimestampNTZType()), T.StructField("author_association", _S),
    T.StructField("repo", _S),
])

DAILY_ISSUES = T.StructType([
    T.StructField("id", _S), T.StructField("number", T.LongType()), T.StructField("state", _S),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("closed_at", T.TimestampNTZType()), T.StructField("date", T.DateType()),
    T.StructField("repo", _S),
])

QUARANTINE = T.StructType([
    T.StructField("kind", _S), T.StructField("path", _S), T.StructField("written_at", T.TimestampType()),
    T.StructField("doc", _S), T.StructField("reason", _S),
])

#: The keyed warehouse tables, their schemas and primary keys.
TABLES = {
    "commits": (COMMITS, ["sha"]),
    "users": (USERS, ["id"]),
    "issues": (ISSUES, ["id", "updated_at"]),
    "daily_issues": (DAILY_ISSUES, ["id", "updated_at", "date"]),
}
