-- Distinct commits per repository and committer day.
WITH good AS (
  SELECT path, written_at, doc,
         doc->>'$.sha' AS sha, doc->>'$.node_id' AS node_id, doc->>'$.repo' AS repo,
         doc->>'$.author.id' AS author_id, doc->>'$.committer.id' AS committer_id,
         doc->>'$.commit.author.date' AS adate, doc->>'$.commit.committer.date' AS cdate
  FROM commit_lines
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND doc->>'$.sha' IS NOT NULL
    AND (doc->>'$.commit.author.date' IS NULL OR try_cast(doc->>'$.commit.author.date' AS TIMESTAMPTZ) IS NOT NULL)
    AND (doc->>'$.commit.committer.date' IS NULL OR try_cast(doc->>'$.commit.committer.date' AS TIMESTAMPTZ) IS NOT NULL)
)
SELECT repo, d AS commit_date, CAST(count(DISTINCT sha) AS BIGINT) AS commits
FROM (SELECT repo, sha, CASE WHEN regexp_matches(cdate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             THEN try_cast(left(cdate, 10) AS DATE) END AS d FROM good)
WHERE d IS NOT NULL
GROUP BY repo, d
