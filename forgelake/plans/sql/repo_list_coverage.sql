-- Listed repositories: whether metadata exists for the exact name and how many good commit lines name it.
WITH good AS (
  SELECT path, written_at, doc,
         doc->>'$.sha' AS sha, doc->>'$.node_id' AS node_id, doc->>'$.repo' AS repo,
         doc->>'$.author.id' AS author_id, doc->>'$.committer.id' AS committer_id,
         doc->>'$.commit.author.date' AS adate, doc->>'$.commit.committer.date' AS cdate
  FROM commit_lines
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND doc->>'$.sha' IS NOT NULL
    AND (doc->>'$.commit.author.date' IS NULL OR try_cast(doc->>'$.commit.author.date' AS TIMESTAMPTZ) IS NOT NULL)
    AND (doc->>'$.commit.committer.date' IS NULL OR try_cast(doc->>'$.commit.committer.date' AS TIMESTAMPTZ) IS NOT NULL)
), keys AS (
  SELECT DISTINCT t AS full_name FROM (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM repo_list)
  WHERE t <> '' AND NOT starts_with(t, '#') AND len(string_split(t, '/')) = 2
    AND split_part(t, '/', 1) <> '' AND split_part(t, '/', 2) <> ''
), meta AS (
  SELECT DISTINCT doc->>'$.full_name' AS full_name FROM repo_lines
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND doc->>'$.id' IS NOT NULL
)
SELECT k.full_name, k.full_name IN (SELECT full_name FROM meta WHERE full_name IS NOT NULL) AS has_metadata,
       CAST((SELECT count(*) FROM good g WHERE g.repo = k.full_name) AS BIGINT) AS commit_lines
FROM keys k
