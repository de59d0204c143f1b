-- Per repository: commits (one per sha and repository), those committed after authoring, and p90 of the delay in hours.
WITH good AS (
  SELECT path, written_at, doc,
         doc->>'$.sha' AS sha, doc->>'$.node_id' AS node_id, doc->>'$.repo' AS repo,
         doc->>'$.author.id' AS author_id, doc->>'$.committer.id' AS committer_id,
         doc->>'$.commit.author.date' AS adate, doc->>'$.commit.committer.date' AS cdate
  FROM commit_lines
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND doc->>'$.sha' IS NOT NULL
    AND (doc->>'$.commit.author.date' IS NULL OR try_cast(doc->>'$.commit.author.date' AS TIMESTAMPTZ) IS NOT NULL)
    AND (doc->>'$.commit.committer.date' IS NULL OR try_cast(doc->>'$.commit.committer.date' AS TIMESTAMPTZ) IS NOT NULL)
), one AS (
  SELECT sha, repo, epoch(try_cast(cdate AS TIMESTAMPTZ) - try_cast(adate AS TIMESTAMPTZ)) / 3600.0 AS delay_hours
  FROM good WHERE try_cast(adate AS TIMESTAMPTZ) IS NOT NULL AND try_cast(cdate AS TIMESTAMPTZ) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sha, repo ORDER BY written_at, try_cast(adate AS TIMESTAMPTZ), try_cast(cdate AS TIMESTAMPTZ)) = 1
)
SELECT repo, CAST(count(*) AS BIGINT) AS commits, CAST(count(*) FILTER (WHERE delay_hours > 0) AS BIGINT) AS delayed_commits,
       quantile_cont(delay_hours, 0.9) AS p90_delay_hours
FROM one GROUP BY repo
