-- Per repository: plain issues, pull requests and merged pull requests by each id's latest fetched revision.
WITH good_issues AS (
  SELECT written_at, doc FROM issue_lines
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND doc->>'$.id' IS NOT NULL AND doc->>'$.updated_at' IS NOT NULL
    AND (doc->>'$.created_at' IS NULL OR try_cast(doc->>'$.created_at' AS TIMESTAMPTZ) IS NOT NULL)
    AND try_cast(doc->>'$.updated_at' AS TIMESTAMPTZ) IS NOT NULL
    AND (doc->>'$.closed_at' IS NULL OR try_cast(doc->>'$.closed_at' AS TIMESTAMPTZ) IS NOT NULL)
), fetched AS (
  SELECT * FROM (
    SELECT doc->>'$.id' AS id, try_cast(regexp_replace(doc->>'$.updated_at', '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS updated_at, doc->>'$.state' AS state,
           doc->>'$.repo' AS repo, try_cast(doc->>'$.number' AS BIGINT) AS number,
           CASE WHEN json_type(doc, '$.pull_request') = 'OBJECT' THEN true ELSE false END AS is_pr,
           doc->>'$.pull_request.merged_at' AS merged_at, written_at, doc,
           try_cast(regexp_replace(doc->>'$.created_at', '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS created_at
    FROM good_issues)
  QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY written_at, doc) = 1
), latest AS (
  SELECT * FROM fetched QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, written_at) = 1
)
SELECT repo, CAST(count(*) FILTER (WHERE NOT is_pr) AS BIGINT) AS issues,
       CAST(count(*) FILTER (WHERE is_pr) AS BIGINT) AS pull_requests,
       CAST(count(*) FILTER (WHERE is_pr AND merged_at IS NOT NULL) AS BIGINT) AS merged_pull_requests
FROM latest GROUP BY repo
