-- Parseable commit lines whose path day differs from the committer time's UTC day, or either is missing.
SELECT path, sha, filed_day, utc_day FROM (
  SELECT path, doc->>'$.sha' AS sha, CASE WHEN regexp_matches(path, '^commits/[0-9]{4}/[0-9]{2}/[0-9]{2}/data\.json$')
            THEN try_cast(replace(substr(path, 9, 10), '/', '-') AS DATE) END AS filed_day,
         CAST(try_cast(doc->>'$.commit.committer.date' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS utc_day
  FROM commit_lines WHERE json_valid(doc) AND json_type(doc) = 'OBJECT')
WHERE filed_day IS NULL OR utc_day IS NULL OR filed_day <> utc_day
