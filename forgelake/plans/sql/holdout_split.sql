-- The last ceil(n / 10) days of the daily series are 'test', the rest 'train'.
WITH daily AS (
  SELECT DISTINCT d AS commit_date
  FROM (SELECT CASE WHEN regexp_matches(doc->>'$.commit.committer.date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN try_cast(left(doc->>'$.commit.committer.date', 10) AS DATE) END AS d
        FROM commit_lines WHERE json_valid(doc) AND json_type(doc) = 'OBJECT')
  WHERE d IS NOT NULL
)
SELECT commit_date, CASE WHEN row_number() OVER (ORDER BY commit_date DESC) <= ceil(count(*) OVER () / 10.0)
                         THEN 'test' ELSE 'train' END AS split
FROM daily ORDER BY commit_date
