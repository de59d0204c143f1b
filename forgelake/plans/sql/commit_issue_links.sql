-- Numbers written as #123 in the messages of loaded commits, with the current state of the issues they name.
WITH good AS (
  SELECT doc->>'$.sha' AS sha, doc->>'$.repo' AS repo, doc->>'$.commit.message' AS message, written_at, doc
  FROM commit_lines
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND doc->>'$.sha' IS NOT NULL
    AND (doc->>'$.commit.author.date' IS NULL OR try_cast(doc->>'$.commit.author.date' AS TIMESTAMPTZ) IS NOT NULL)
    AND (doc->>'$.commit.committer.date' IS NULL OR try_cast(doc->>'$.commit.committer.date' AS TIMESTAMPTZ) IS NOT NULL)
), commits AS (
  SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY sha ORDER BY written_at, repo NULLS FIRST, doc) = 1
), digits AS (
  SELECT sha, repo, unnest(regexp_extract_all(message, '#([0-9]+)', 1)) AS digits FROM commits
), mentions AS (
  SELECT DISTINCT sha, repo, CAST(digits AS BIGINT) AS number FROM (SELECT * FROM digits WHERE length(digits) <= 18)
), issues AS ({issue_current_state})
SELECT m.sha, m.repo, m.number, i.id AS issue_id, i.title, i.state
FROM mentions m LEFT JOIN issues i ON i.repo = m.repo AND i.number = m.number
