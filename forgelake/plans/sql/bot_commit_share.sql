-- Per repository: commits and those by bots, the merge account or an unknown committer.
WITH good AS (
  SELECT path, written_at, doc,
         doc->>'$.sha' AS sha, doc->>'$.node_id' AS node_id, doc->>'$.repo' AS repo,
         doc->>'$.author.id' AS author_id, doc->>'$.committer.id' AS committer_id,
         doc->>'$.commit.author.date' AS adate, doc->>'$.commit.committer.date' AS cdate
  FROM commit_lines
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND doc->>'$.sha' IS NOT NULL
    AND (doc->>'$.commit.author.date' IS NULL OR try_cast(doc->>'$.commit.author.date' AS TIMESTAMPTZ) IS NOT NULL)
    AND (doc->>'$.commit.committer.date' IS NULL OR try_cast(doc->>'$.commit.committer.date' AS TIMESTAMPTZ) IS NOT NULL)
), commits AS (
  SELECT sha, node_id, author_id,
         try_cast(regexp_replace(adate, '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS created_at,
         repo, committer_id
  FROM (SELECT *, row_number() OVER (PARTITION BY sha ORDER BY written_at, repo NULLS FIRST, doc) AS rn FROM good)
  WHERE rn = 1
), occ AS (
  SELECT path, written_at, doc->'$.author' AS a FROM good WHERE doc->>'$.author.id' IS NOT NULL
  UNION ALL
  SELECT path, written_at, doc->'$.committer' AS a FROM good WHERE doc->>'$.committer.id' IS NOT NULL
), users AS (
  SELECT login, id, node_id, avatar_url, url, type, user_view_type, site_admin FROM (
    SELECT a->>'$.login' AS login, a->>'$.id' AS id, a->>'$.node_id' AS node_id, a->>'$.avatar_url' AS avatar_url,
           a->>'$.url' AS url, a->>'$.type' AS type, a->>'$.user_view_type' AS user_view_type,
           a->>'$.site_admin' AS site_admin,
           row_number() OVER (PARTITION BY a->>'$.id' ORDER BY written_at, path, a->>'$.login' NULLS FIRST) AS rn
    FROM occ) WHERE rn = 1
)
SELECT c.repo, CAST(count(*) AS BIGINT) AS commits,
       CAST(count(*) FILTER (WHERE u.type = 'Bot') AS BIGINT) AS bot_commits,
       CAST(count(*) FILTER (WHERE u.login = 'web-flow') AS BIGINT) AS web_flow_commits,
       CAST(count(*) FILTER (WHERE u.id IS NULL) AS BIGINT) AS unknown_committer
FROM commits c LEFT JOIN users u ON u.id = c.committer_id
GROUP BY c.repo
