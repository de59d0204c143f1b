-- Repository keys from the list file: trimmed, comments and blanks skipped, exactly one '/' with text on both sides.
SELECT DISTINCT t AS full_name, split_part(t, '/', 1) AS owner, split_part(t, '/', 2) AS name
FROM (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM repo_list)
WHERE t <> '' AND NOT starts_with(t, '#') AND len(string_split(t, '/')) = 2
  AND split_part(t, '/', 1) <> '' AND split_part(t, '/', 2) <> ''
