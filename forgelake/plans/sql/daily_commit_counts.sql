-- Lines per committer day (first ten characters of the committer date), all repositories pooled.
SELECT d AS commit_date, CAST(count(*) AS BIGINT) AS commit_count
FROM (SELECT CASE WHEN regexp_matches(doc->>'$.commit.committer.date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_cast(left(doc->>'$.commit.committer.date', 10) AS DATE) END AS d
      FROM commit_lines WHERE json_valid(doc) AND json_type(doc) = 'OBJECT')
WHERE d IS NOT NULL
GROUP BY d ORDER BY d
