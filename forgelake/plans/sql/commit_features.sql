-- The forecast features: daily line counts with row lags, weekday (Monday 0) and epoch seconds.
WITH daily AS (
  SELECT d AS commit_date, CAST(count(*) AS BIGINT) AS commit_count
  FROM (SELECT CASE WHEN regexp_matches(doc->>'$.commit.committer.date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN try_cast(left(doc->>'$.commit.committer.date', 10) AS DATE) END AS d
        FROM commit_lines WHERE json_valid(doc) AND json_type(doc) = 'OBJECT')
  WHERE d IS NOT NULL GROUP BY d
)
SELECT commit_date, commit_count, CAST(isodow(commit_date) - 1 AS INTEGER) AS dow,
       lag(commit_count, 1) OVER w AS commit_count_lag1, lag(commit_count, 2) OVER w AS commit_count_lag2,
       lag(commit_count, 7) OVER w AS commit_count_lag7, lag(commit_count, 30) OVER w AS commit_count_lag30,
       CAST(epoch(CAST(commit_date AS TIMESTAMP)) AS BIGINT) AS commit_epoch
FROM daily WINDOW w AS (ORDER BY commit_date)
ORDER BY commit_date
