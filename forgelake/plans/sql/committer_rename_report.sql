-- Each change of login of an account id, between sightings in time order.
WITH good AS (
  SELECT path, written_at, doc,
         doc->>'$.sha' AS sha, doc->>'$.node_id' AS node_id, doc->>'$.repo' AS repo,
         doc->>'$.author.id' AS author_id, doc->>'$.committer.id' AS committer_id,
         doc->>'$.commit.author.date' AS adate, doc->>'$.commit.committer.date' AS cdate
  FROM commit_lines
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND doc->>'$.sha' IS NOT NULL
    AND (doc->>'$.commit.author.date' IS NULL OR try_cast(doc->>'$.commit.author.date' AS TIMESTAMPTZ) IS NOT NULL)
    AND (doc->>'$.commit.committer.date' IS NULL OR try_cast(doc->>'$.commit.committer.date' AS TIMESTAMPTZ) IS NOT NULL)
), seen AS (
  SELECT DISTINCT a->>'$.id' AS id, a->>'$.login' AS login, written_at
  FROM (SELECT written_at, doc->'$.author' AS a FROM good WHERE doc->>'$.author.id' IS NOT NULL
        UNION ALL SELECT written_at, doc->'$.committer' FROM good WHERE doc->>'$.committer.id' IS NOT NULL)
  WHERE a->>'$.login' IS NOT NULL
)
SELECT id, old_login, new_login, changed_at FROM (
  SELECT id, lag(login) OVER (PARTITION BY id ORDER BY written_at, login) AS old_login, login AS new_login,
         written_at AS changed_at FROM seen)
WHERE old_login <> new_login
