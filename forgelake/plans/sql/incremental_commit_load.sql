-- Commits of lines written from 2024-07-01 whose sha is absent from the commits loaded from earlier lines.
WITH good AS (
  SELECT path, written_at, doc,
         doc->>'$.sha' AS sha, doc->>'$.node_id' AS node_id, doc->>'$.repo' AS repo,
         doc->>'$.author.id' AS author_id, doc->>'$.committer.id' AS committer_id,
         doc->>'$.commit.author.date' AS adate, doc->>'$.commit.committer.date' AS cdate
  FROM commit_lines
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND doc->>'$.sha' IS NOT NULL
    AND (doc->>'$.commit.author.date' IS NULL OR try_cast(doc->>'$.commit.author.date' AS TIMESTAMPTZ) IS NOT NULL)
    AND (doc->>'$.commit.committer.date' IS NULL OR try_cast(doc->>'$.commit.committer.date' AS TIMESTAMPTZ) IS NOT NULL)
), early AS (
  SELECT DISTINCT sha FROM good WHERE written_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), late AS (
  SELECT * FROM good WHERE written_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
    AND sha NOT IN (SELECT sha FROM early)
)
SELECT sha, node_id, author_id,
       try_cast(regexp_replace(adate, '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS created_at, repo, committer_id
FROM late QUALIFY row_number() OVER (PARTITION BY sha ORDER BY written_at, repo NULLS FIRST, doc) = 1
