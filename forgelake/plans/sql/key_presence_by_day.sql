-- Per kind, day of the batch path and top-level key: lines holding the key, and parseable lines of the day.
WITH lines AS (
  SELECT 'commit' AS kind, CASE WHEN regexp_matches(path, '^commits/[0-9]{4}/[0-9]{2}/[0-9]{2}/data\.json$')
                                THEN try_cast(replace(substr(path, 9, 10), '/', '-') AS DATE) END AS day, doc
  FROM commit_lines
  UNION ALL
  SELECT 'issue', CASE WHEN regexp_matches(path, '^issues/[0-9]{4}/[0-9]{2}/[0-9]{2}/data\.json$')
                       THEN try_cast(replace(substr(path, 8, 10), '/', '-') AS DATE) END, doc
  FROM issue_lines
), parsed AS (
  SELECT kind, day, list_distinct(json_keys(doc)) AS keys FROM lines
  WHERE day IS NOT NULL AND json_valid(doc) AND json_type(doc) = 'OBJECT'
), totals AS (SELECT kind, day, CAST(count(*) AS BIGINT) AS lines FROM parsed GROUP BY 1, 2)
SELECT p.kind, p.day, k AS key_name, CAST(count(*) AS BIGINT) AS with_key, t.lines
FROM parsed p, unnest(p.keys) AS u(k), totals t
WHERE t.kind = p.kind AND t.day = p.day
GROUP BY p.kind, p.day, k, t.lines
