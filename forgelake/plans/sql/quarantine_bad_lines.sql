-- Bad raw lines of all three kinds with the first reason they fail a load.
WITH parsed AS (
  SELECT 'commit' AS kind, path, written_at, doc, CASE WHEN json_valid(doc) THEN doc END AS j FROM commit_lines
  UNION ALL SELECT 'issue', path, written_at, doc, CASE WHEN json_valid(doc) THEN doc END FROM issue_lines
  UNION ALL SELECT 'repository', path, written_at, doc, CASE WHEN json_valid(doc) THEN doc END FROM repo_lines
), lines AS (
  SELECT kind, path, written_at, doc,
         CASE WHEN NOT coalesce(json_type(j) = 'OBJECT', false) THEN 'not_json'
              WHEN kind = 'commit' AND j->>'$.sha' IS NULL THEN 'missing_key'
              WHEN kind = 'issue' AND (j->>'$.id' IS NULL OR j->>'$.updated_at' IS NULL) THEN 'missing_key'
              WHEN kind = 'repository' AND j->>'$.id' IS NULL THEN 'missing_key'
              WHEN kind = 'commit' AND (
                   (j->>'$.commit.author.date' IS NOT NULL AND try_cast(j->>'$.commit.author.date' AS TIMESTAMPTZ) IS NULL)
                OR (j->>'$.commit.committer.date' IS NOT NULL AND try_cast(j->>'$.commit.committer.date' AS TIMESTAMPTZ) IS NULL))
                THEN 'bad_timestamp'
              WHEN kind = 'issue' AND (
                   (j->>'$.created_at' IS NOT NULL AND try_cast(j->>'$.created_at' AS TIMESTAMPTZ) IS NULL)
                OR try_cast(j->>'$.updated_at' AS TIMESTAMPTZ) IS NULL
                OR (j->>'$.closed_at' IS NOT NULL AND try_cast(j->>'$.closed_at' AS TIMESTAMPTZ) IS NULL))
                THEN 'bad_timestamp' END AS reason
  FROM parsed
)
SELECT kind, path, written_at, doc, reason FROM lines WHERE reason IS NOT NULL
