-- Whether any parseable line of the repositories file holds each required key.
WITH keys AS (
  SELECT json_keys(doc) AS k FROM repo_lines WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
), checks("column", ord) AS (VALUES ('id', 1), ('name', 2), ('full_name', 3), ('private', 4), ('owner', 5))
SELECT c."column", coalesce(bool_or(list_contains(k.k, c."column")), false) AS success
FROM checks c LEFT JOIN keys k ON true
GROUP BY c."column"
