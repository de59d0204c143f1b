-- Per repository and Monday-started week of the author date: commits and distinct authors, gaps filled with zeros.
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
), weekly AS (
  SELECT repo, CAST(date_trunc('week', created_at) AS DATE) AS week, CAST(count(*) AS BIGINT) AS commits,
         CAST(count(DISTINCT author_id) AS BIGINT) AS authors
  FROM commits WHERE created_at IS NOT NULL AND repo IS NOT NULL GROUP BY 1, 2
), spans AS (SELECT repo, min(week) AS lo, max(week) AS hi FROM weekly GROUP BY repo),
calendar AS (
  SELECT repo, CAST(w AS DATE) AS week FROM spans, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY) t(w)
)
SELECT c.repo, c.week, coalesce(w.commits, 0) AS commits, coalesce(w.authors, 0) AS authors
FROM calendar c LEFT JOIN weekly w ON w.repo = c.repo AND w.week = c.week
