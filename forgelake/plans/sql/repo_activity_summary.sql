-- Per repository in commits or issues: commits, distinct authors, commit span, issues and open issues.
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
), good_issues AS (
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
), c AS (
  SELECT repo, CAST(count(*) AS BIGINT) AS commits, CAST(count(DISTINCT author_id) AS BIGINT) AS contributors,
         min(created_at) AS first_commit_at, max(created_at) AS last_commit_at
  FROM commits GROUP BY repo
), cur AS (
  SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), i AS (
  SELECT repo, CAST(count(DISTINCT id) AS BIGINT) AS issues FROM issues GROUP BY repo
), o AS (
  SELECT repo, CAST(count(*) AS BIGINT) AS open_issues FROM cur WHERE state = 'open' GROUP BY repo
), repos AS (SELECT repo FROM c UNION SELECT repo FROM i UNION SELECT repo FROM o)
SELECT r.repo, coalesce(c.commits, 0) AS commits, coalesce(c.contributors, 0) AS contributors,
       c.first_commit_at, c.last_commit_at, coalesce(i.issues, 0) AS issues, coalesce(o.open_issues, 0) AS open_issues
FROM repos r LEFT JOIN c USING (repo) LEFT JOIN i USING (repo) LEFT JOIN o USING (repo)
WHERE r.repo IS NOT NULL
