-- One verdict per suite: batches checked, failed checks, and pass when none failed.
WITH commit_lines_b AS (
  SELECT path, CASE WHEN regexp_matches(path, '^commits/[0-9]{4}/[0-9]{2}/[0-9]{2}/data\.json$')
                    THEN try_cast(replace(substr(path, 9, 10), '/', '-') AS DATE) END AS batch_date,
         CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN json_keys(doc) END AS keys
  FROM commit_lines
), ccheck("column") AS (VALUES ('sha'), ('parents'), ('commit'), ('committer'), ('author')),
rcheck("column") AS (VALUES ('id'), ('name'), ('full_name'), ('private'), ('owner')),
report AS (
  SELECT 'commits' AS suite, l.path AS batch, c."column", coalesce(bool_or(list_contains(l.keys, c."column")), false) AS success
  FROM commit_lines_b l CROSS JOIN ccheck c WHERE l.batch_date IS NOT NULL GROUP BY l.path, c."column"
  UNION ALL
  SELECT 'repositories', 'repositories/data.json', c."column", coalesce(bool_or(list_contains(k.keys, c."column")), false)
  FROM rcheck c LEFT JOIN (SELECT json_keys(doc) AS keys FROM repo_lines WHERE json_valid(doc) AND json_type(doc) = 'OBJECT') k ON true
  GROUP BY c."column"
), suites(suite) AS (VALUES ('commits'), ('repositories'))
SELECT s.suite, CAST(count(DISTINCT r.batch) AS BIGINT) AS batches,
       CAST(count(*) FILTER (WHERE NOT r.success) AS BIGINT) AS failed_checks,
       count(*) FILTER (WHERE NOT r.success) = 0 AS success
FROM suites s LEFT JOIN report r USING (suite) GROUP BY s.suite
