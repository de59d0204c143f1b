-- Per kind and file: lines, distinct documents, repeats, and repeats within one run.
WITH lines AS (
  SELECT 'commit' AS kind, path, written_at, doc FROM commit_lines
  UNION ALL SELECT 'issue', path, written_at, doc FROM issue_lines
), same_run AS (
  SELECT kind, path, sum(n - 1) AS same_run_repeats
  FROM (SELECT kind, path, doc, written_at, count(*) AS n FROM lines GROUP BY ALL) GROUP BY kind, path
)
SELECT l.kind, l.path, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT l.doc) AS BIGINT) AS distinct_docs,
       CAST(count(*) - count(DISTINCT l.doc) AS BIGINT) AS repeated, CAST(any_value(s.same_run_repeats) AS BIGINT) AS same_run_repeats
FROM lines l JOIN same_run s ON s.kind = l.kind AND s.path = l.path
GROUP BY l.kind, l.path
