-- Good commit lines committed within 2024-12-28 .. 2024-12-31 00:00 and good issue lines updated since 2024-12-28.
WITH good AS (
  SELECT path, written_at, doc,
         doc->>'$.sha' AS sha, doc->>'$.node_id' AS node_id, doc->>'$.repo' AS repo,
         doc->>'$.author.id' AS author_id, doc->>'$.committer.id' AS committer_id,
         doc->>'$.commit.author.date' AS adate, doc->>'$.commit.committer.date' AS cdate
  FROM commit_lines
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND doc->>'$.sha' IS NOT NULL
    AND (doc->>'$.commit.author.date' IS NULL OR try_cast(doc->>'$.commit.author.date' AS TIMESTAMPTZ) IS NOT NULL)
    AND (doc->>'$.commit.committer.date' IS NULL OR try_cast(doc->>'$.commit.committer.date' AS TIMESTAMPTZ) IS NOT NULL)
), good_issues AS (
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
)
SELECT 'commit' AS kind, path, written_at, doc FROM good
WHERE try_cast(regexp_replace(cdate, '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) BETWEEN TIMESTAMP '2024-12-28 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
UNION ALL
SELECT 'issue', i.path, i.written_at, i.doc FROM issue_lines i
WHERE json_valid(i.doc) AND json_type(i.doc) = 'OBJECT' AND i.doc->>'$.id' IS NOT NULL
  AND (i.doc->>'$.created_at' IS NULL OR try_cast(i.doc->>'$.created_at' AS TIMESTAMPTZ) IS NOT NULL)
  AND (i.doc->>'$.closed_at' IS NULL OR try_cast(i.doc->>'$.closed_at' AS TIMESTAMPTZ) IS NOT NULL)
  AND try_cast(regexp_replace(i.doc->>'$.updated_at', '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) >= TIMESTAMP '2024-12-28 00:00:00'
