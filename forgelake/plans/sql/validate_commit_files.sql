-- The commit batch checks for the batch files that received a line on 2024-06-02 (UTC), judged on all their lines.
WITH listed AS (
  SELECT DISTINCT path FROM commit_lines WHERE CAST(written_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-06-02'
), lines AS (
  SELECT path, CASE WHEN regexp_matches(path, '^commits/[0-9]{4}/[0-9]{2}/[0-9]{2}/data\.json$')
                    THEN try_cast(replace(substr(path, 9, 10), '/', '-') AS DATE) END AS batch_date,
         CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN json_keys(doc) END AS keys
  FROM commit_lines WHERE path IN (SELECT path FROM listed)
), checks("column") AS (VALUES ('sha'), ('parents'), ('commit'), ('committer'), ('author'))
SELECT l.batch_date, l.path, c."column", coalesce(bool_or(list_contains(l.keys, c."column")), false) AS success
FROM lines l CROSS JOIN checks c WHERE l.batch_date IS NOT NULL
GROUP BY l.batch_date, l.path, c."column"
