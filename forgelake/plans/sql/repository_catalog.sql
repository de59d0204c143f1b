-- One typed row per repository id; the latest-written line wins, then the greatest document text.
SELECT id, full_name, owner_login, private, fork, archived, language, stargazers_count, created_at, pushed_at FROM (
  SELECT try_cast(doc->>'$.id' AS BIGINT) AS id, doc->>'$.full_name' AS full_name, doc->>'$.owner.login' AS owner_login,
         try_cast(doc->>'$.private' AS BOOLEAN) AS private, try_cast(doc->>'$.fork' AS BOOLEAN) AS fork,
         try_cast(doc->>'$.archived' AS BOOLEAN) AS archived, doc->>'$.language' AS language,
         try_cast(doc->>'$.stargazers_count' AS BIGINT) AS stargazers_count,
         try_cast(regexp_replace(doc->>'$.created_at', '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS created_at,
         try_cast(regexp_replace(doc->>'$.pushed_at', '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS pushed_at,
         row_number() OVER (PARTITION BY doc->>'$.id' ORDER BY written_at DESC, doc DESC) AS rn
  FROM repo_lines WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND doc->>'$.id' IS NOT NULL)
WHERE rn = 1
