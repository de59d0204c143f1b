-- Logins per account id with first and last sighting and the current one.
WITH good AS (
  SELECT path, written_at, doc,
         doc->>'$.sha' AS sha, doc->>'$.node_id' AS node_id, doc->>'$.repo' AS repo,
         doc->>'$.author.id' AS author_id, doc->>'$.committer.id' AS committer_id,
         doc->>'$.commit.author.date' AS adate, doc->>'$.commit.committer.date' AS cdate
  FROM commit_lines
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND doc->>'$.sha' IS NOT NULL
    AND (doc->>'$.commit.author.date' IS NULL OR try_cast(doc->>'$.commit.author.date' AS TIMESTAMPTZ) IS NOT NULL)
    AND (doc->>'$.commit.committer.date' IS NULL OR try_cast(doc->>'$.commit.committer.date' AS TIMESTAMPTZ) IS NOT NULL)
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
), per AS (
  SELECT a->>'$.id' AS id, a->>'$.login' AS login,
         min(written_at) AS first_seen, max(written_at) AS last_seen
  FROM occ GROUP BY 1, 2
)
SELECT id, login, first_seen, last_seen,
       row_number() OVER (PARTITION BY id ORDER BY last_seen DESC, login DESC NULLS LAST) = 1 AS is_current
FROM per
