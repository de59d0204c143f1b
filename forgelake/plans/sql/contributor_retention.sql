-- Contributors active in each calendar month since the month of their first commit, by that month.
WITH commits AS ({load_commits}), active AS (
  SELECT DISTINCT author_id, CAST(date_trunc('month', created_at) AS DATE) AS month
  FROM commits WHERE author_id IS NOT NULL AND created_at IS NOT NULL
), arrived AS (SELECT author_id, min(month) AS cohort FROM active GROUP BY 1
), sizes AS (SELECT cohort, count(*) AS cohort_size FROM arrived GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_since, cohort_size, count(*) AS active
FROM active JOIN arrived USING (author_id) JOIN sizes USING (cohort) GROUP BY ALL
