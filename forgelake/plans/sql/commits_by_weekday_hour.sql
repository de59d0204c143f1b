-- Commits per weekday (Monday 0) and hour of the author's written clock.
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
)
SELECT CAST(isodow(created_at) - 1 AS INTEGER) AS dow, CAST(hour(created_at) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS commits
FROM commits WHERE created_at IS NOT NULL GROUP BY 1, 2
