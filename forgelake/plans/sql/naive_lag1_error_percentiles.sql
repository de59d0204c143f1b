-- p10, p50 and p90 of the absolute error of the lag-one baseline on held-out days.
WITH daily AS (
  SELECT d AS commit_date, CAST(count(*) AS BIGINT) AS commit_count
  FROM (SELECT CASE WHEN regexp_matches(doc->>'$.commit.committer.date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN try_cast(left(doc->>'$.commit.committer.date', 10) AS DATE) END AS d
        FROM commit_lines WHERE json_valid(doc) AND json_type(doc) = 'OBJECT')
  WHERE d IS NOT NULL GROUP BY d
), feats AS (
  SELECT commit_count - lag(commit_count, 1) OVER (ORDER BY commit_date) AS diff,
         row_number() OVER (ORDER BY commit_date DESC) AS back, count(*) OVER () AS n
  FROM daily
)
SELECT quantile_cont(abs(diff), 0.1) AS p10, quantile_cont(abs(diff), 0.5) AS p50, quantile_cont(abs(diff), 0.9) AS p90
FROM feats WHERE back <= ceil(n / 10.0) AND diff IS NOT NULL
