-- Failing values of the leaderboard tests: logins in more than one row, and null logins.
WITH good AS (
  SELECT path, written_at, doc,
         doc->>'$.sha' AS sha, doc->>'$.node_id' AS node_id, doc->>'$.repo' AS repo,
         doc->>'$.author.id' AS author_id, doc->>'$.committer.id' AS committer_id,
         doc->>'$.commit.author.date' AS adate, doc->>'$.commit.committer.date' AS cdate
  FROM commit_lines
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND doc->>'$.sha' IS NOT NULL
    AND (doc->>'$.commit.author.date' IS NULL OR try_cast(doc->>'$.commit.author.date' AS TIMESTAMPTZ) IS NOT NULL)
    AND (doc->>'$.commit.committer.date' IS NULL OR try_cast(doc->>'$.commit.committer.date' AS TIMESTAMPTZ) IS NOT NULL)
), commits AS (
  SELECT sha, node_id, author_id,
         try_cast(regexp_replace(adate, '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS created_at,
         repo, committer_id
  FROM (SELECT *, row_number() OVER (PARTITION BY sha ORDER BY written_at, repo NULLS FIRST, doc) AS rn FROM good)
  WHERE rn = 1
), users AS (
  SELECT * FROM (
    SELECT a->>'$.login' AS login, a->>'$.id' AS id, a->>'$.type' AS type,
           row_number() OVER (PARTITION BY a->>'$.id' ORDER BY written_at, path, a->>'$.login' NULLS FIRST) AS rn
    FROM (SELECT path, written_at, doc->'$.author' AS a FROM good WHERE doc->>'$.author.id' IS NOT NULL
          UNION ALL SELECT path, written_at, doc->'$.committer' FROM good WHERE doc->>'$.committer.id' IS NOT NULL))
  WHERE rn = 1
), board AS (
  SELECT u.login, c.repo, count(*) AS count FROM commits c JOIN users u ON u.id = c.committer_id
  WHERE u.type = 'User' AND u.login <> 'web-flow' GROUP BY 1, 2
)
SELECT 'unique' AS test, login, CAST(count(*) AS BIGINT) AS occurrences FROM board
WHERE login IS NOT NULL GROUP BY login HAVING count(*) > 1
UNION ALL
SELECT 'not_null', NULL, CAST(count(*) AS BIGINT) FROM board WHERE login IS NULL HAVING count(*) > 0
