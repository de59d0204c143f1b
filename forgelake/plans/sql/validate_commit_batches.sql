-- Per daily commit batch and required key: whether any parseable line holds the key.
WITH lines AS (
  SELECT path, CASE WHEN regexp_matches(path, '^commits/[0-9]{4}/[0-9]{2}/[0-9]{2}/data\.json$')
            THEN try_cast(replace(substr(path, 9, 10), '/', '-') AS DATE) END AS batch_date,
         CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN json_keys(doc) END AS keys
  FROM commit_lines
), checks("column", ord) AS (VALUES ('sha', 1), ('parents', 2), ('commit', 3), ('committer', 4), ('author', 5))
SELECT l.batch_date, l.path, c."column", coalesce(bool_or(list_contains(l.keys, c."column")), false) AS success
FROM lines l CROSS JOIN checks c
WHERE l.batch_date IS NOT NULL
GROUP BY l.batch_date, l.path, c."column"
