-- Each distinct (committer day, document) once, with its first write time and number of copies.
SELECT CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT'
             AND regexp_matches(doc->>'$.commit.committer.date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(left(doc->>'$.commit.committer.date', 10) AS DATE) END AS day,
       doc, min(written_at) AS first_written, CAST(count(*) AS BIGINT) AS copies
FROM commit_lines GROUP BY 1, 2
