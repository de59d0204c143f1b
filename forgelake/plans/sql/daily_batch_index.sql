-- Daily commit batch files with their date parts and line counts.
SELECT path, batch_date, year(batch_date) AS year, month(batch_date) AS month, day(batch_date) AS day,
       CAST(count(*) AS BIGINT) AS lines
FROM (SELECT path, CASE WHEN regexp_matches(path, '^commits/[0-9]{4}/[0-9]{2}/[0-9]{2}/data\.json$')
            THEN try_cast(replace(substr(path, 9, 10), '/', '-') AS DATE) END AS batch_date FROM commit_lines)
WHERE batch_date IS NOT NULL
GROUP BY path, batch_date ORDER BY batch_date
