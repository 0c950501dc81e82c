WITH people AS (
    SELECT id, nullif(lower(trim(first_name, ' ')), '') AS first_name,
           nullif(lower(trim(last_name, ' ')), '') AS last_name, nullif(lower(trim(city, ' ')), '') AS city
    FROM party_extract
    WHERE id <> ''
)
SELECT a.id AS id_a, b.id AS id_b, min((a.last_name <> b.last_name)::INT) AS edits
FROM people AS a JOIN people AS b USING (first_name, city)
-- Spelled out because levenshtein() counts bytes, not code points.
WHERE a.id < b.id AND list_bool_or(list_transform(
    range(greatest(length(a.last_name), length(b.last_name))),
    lambda kept: a.last_name[:kept] = b.last_name[:kept] AND (
        a.last_name[kept + 2:] IN (b.last_name[kept + 2:], b.last_name[kept + 1:])
        OR a.last_name[kept + 1:] = b.last_name[kept + 2:])))
GROUP BY id_a, id_b
