-- Per issue and label: first and last fetched revision carrying it, and whether the latest fetched revision does.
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
), fetched AS (
  SELECT * FROM rev2 QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY written_at, doc) = 1
), latest AS (
  SELECT id, repo, labels AS latest_labels FROM fetched QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), seen AS (
  SELECT id, l AS label, min(updated_at) AS first_seen_at, max(updated_at) AS last_seen_at
  FROM fetched, unnest(labels) AS u(l) WHERE l IS NOT NULL GROUP BY 1, 2
)
SELECT s.id, l.repo, s.label, s.first_seen_at, s.last_seen_at, coalesce(list_contains(l.latest_labels, s.label), false) AS on_latest
FROM seen s JOIN latest l USING (id)
