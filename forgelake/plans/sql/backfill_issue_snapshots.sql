-- For each date of 2023 and 2024, every issue's latest row updated at or before that midnight.
WITH good_issues AS (
  SELECT written_at, doc FROM issue_lines
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND doc->>'$.id' IS NOT NULL AND doc->>'$.updated_at' IS NOT NULL
    AND (doc->>'$.created_at' IS NULL OR try_cast(doc->>'$.created_at' AS TIMESTAMPTZ) IS NOT NULL)
    AND try_cast(doc->>'$.updated_at' AS TIMESTAMPTZ) IS NOT NULL
    AND (doc->>'$.closed_at' IS NULL OR try_cast(doc->>'$.closed_at' AS TIMESTAMPTZ) IS NOT NULL)
), rev AS (
  SELECT written_at, doc,
         doc->>'$.url' AS url, doc->>'$.repository_url' AS repository_url, doc->>'$.id' AS id,
         doc->>'$.node_id' AS node_id, try_cast(doc->>'$.number' AS BIGINT) AS number, doc->>'$.title' AS title,
         CASE WHEN json_type(doc, '$.labels') = 'ARRAY' THEN json_extract_string(doc, '$.labels[*].name') END AS names,
         doc->>'$.state' AS state, try_cast(doc->>'$.locked' AS BOOLEAN) AS locked,
         try_cast(doc->>'$.comments' AS BIGINT) AS comments,
         try_cast(regexp_replace(doc->>'$.created_at', '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS created_at,
         try_cast(regexp_replace(doc->>'$.updated_at', '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS updated_at,
         try_cast(regexp_replace(doc->>'$.closed_at', '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS closed_at,
         doc->>'$.author_association' AS author_association, doc->>'$.repo' AS repo,
         doc->'$.pull_request' AS pull_request
  FROM good_issues
), rev2 AS (
  SELECT * EXCLUDE (names),
         CASE WHEN coalesce(len(names), 0) = 0 THEN [NULL::VARCHAR]
              ELSE list_filter(names, lambda x, i: list_position(names, x) = i) END AS labels
  FROM rev
), cand AS (
  SELECT url, repository_url, id, node_id, number, title, labels, state, locked, comments, created_at,
         updated_at, closed_at, author_association, repo, written_at, doc, 0 AS synthetic,
         NULL::TIMESTAMP AS src_updated FROM rev2
  UNION ALL
  SELECT url, repository_url, id, node_id, number, title, labels, 'open', locked, comments, created_at,
         created_at, closed_at, author_association, repo, written_at, doc, 1, updated_at
  FROM rev2 WHERE state = 'closed' AND created_at IS NOT NULL
), issues AS (
  SELECT url, repository_url, id, node_id, number, title, labels, state, locked, comments, created_at,
         updated_at, closed_at, author_association, repo
  FROM (SELECT *, row_number() OVER (PARTITION BY id, updated_at
                                     ORDER BY synthetic, written_at, src_updated NULLS FIRST, doc) AS rn FROM cand)
  WHERE rn = 1
), dates AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) t(d)
)
SELECT id, number, state, created_at, updated_at, closed_at, date, repo FROM (
  SELECT i.*, d.date, row_number() OVER (PARTITION BY i.id, d.date ORDER BY i.updated_at DESC) AS rn
  FROM issues i JOIN dates d ON i.updated_at <= CAST(d.date AS TIMESTAMP))
WHERE rn = 1
