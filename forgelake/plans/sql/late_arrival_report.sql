-- Per repository: commit lines, lines later than three days after their committer day, early lines, largest delay.
WITH rows AS (
  SELECT doc->>'$.repo' AS repo,
         CAST(CAST(written_at AT TIME ZONE 'UTC' AS DATE) - CASE WHEN regexp_matches(doc->>'$.commit.committer.date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(left(doc->>'$.commit.committer.date', 10) AS DATE) END AS INTEGER) AS delay
  FROM commit_lines WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
    AND try_cast(doc->>'$.commit.committer.date' AS TIMESTAMPTZ) IS NOT NULL
)
SELECT repo, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE delay > 3) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS early_lines, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM rows WHERE repo IS NOT NULL AND delay IS NOT NULL
GROUP BY repo
