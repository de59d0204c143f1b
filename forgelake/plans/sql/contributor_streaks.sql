-- Per author: distinct active days and the longest run of consecutive active days with its first day.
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
), days AS (
  SELECT DISTINCT author_id, CAST(created_at AS DATE) AS d FROM commits WHERE author_id IS NOT NULL AND created_at IS NOT NULL
), runs AS (
  SELECT author_id, d - CAST(row_number() OVER (PARTITION BY author_id ORDER BY d) AS INTEGER) AS grp, d FROM days
), lens AS (
  SELECT author_id, grp, count(*) AS len, min(d) AS start FROM runs GROUP BY 1, 2
)
SELECT author_id, CAST(sum(len) OVER (PARTITION BY author_id) AS BIGINT) AS active_days,
       CAST(len AS INTEGER) AS longest_streak, start AS streak_start
FROM lens
QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY len DESC, start) = 1
