-- Held-out days predicted by the previous series row's count.
WITH daily AS (
  SELECT d AS commit_date, CAST(count(*) AS BIGINT) AS commit_count
  FROM (SELECT CASE WHEN regexp_matches(doc->>'$.commit.committer.date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN try_cast(left(doc->>'$.commit.committer.date', 10) AS DATE) END AS d
        FROM commit_lines WHERE json_valid(doc) AND json_type(doc) = 'OBJECT')
  WHERE d IS NOT NULL GROUP BY d
), feats AS (
  SELECT commit_date, commit_count, CAST(isodow(commit_date) - 1 AS BIGINT) AS dow,
         CAST(lag(commit_count, 1) OVER w AS DOUBLE) AS commit_count_lag1,
         CAST(lag(commit_count, 2) OVER w AS DOUBLE) AS commit_count_lag2,
         row_number() OVER (ORDER BY commit_date DESC) AS back, count(*) OVER () AS n
  FROM daily WINDOW w AS (ORDER BY commit_date)
)
SELECT commit_count_lag1, commit_count_lag2, dow, commit_count AS value, commit_count_lag1 AS prediction,
       commit_count - commit_count_lag1 AS diff, CAST(commit_date AS TIMESTAMP) AS date
FROM feats WHERE back <= ceil(n / 10.0)
