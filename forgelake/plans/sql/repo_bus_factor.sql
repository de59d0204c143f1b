-- The fewest human authors who together wrote at least half of a repository's commits.
WITH commits AS ({load_commits}), users AS ({load_users}), per_author AS (
  SELECT repo, author_id, count(*) AS wrote
  FROM commits JOIN users ON author_id = id
  WHERE repo IS NOT NULL AND type = 'User' AND login <> 'web-flow' GROUP BY 1, 2
), ranked AS (
  SELECT *, sum(wrote) OVER (PARTITION BY repo) AS total,
         row_number() OVER w AS place, sum(wrote) OVER (w ROWS UNBOUNDED PRECEDING) AS reached
  FROM per_author WINDOW w AS (PARTITION BY repo ORDER BY wrote DESC, author_id)
)
SELECT repo, CAST(max(total) AS BIGINT) AS commits, count(*) AS authors,
       min(place) FILTER (2 * reached >= total) AS bus_factor, max(wrote) / max(total) AS top_share
FROM ranked GROUP BY repo
