WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
elements AS (SELECT m.Id AS movie_id, unnest(m.genres) AS g FROM records),
lookup AS (SELECT DISTINCT g.id AS id, g.name AS name FROM elements WHERE g.name IS NOT NULL AND g.name <> '')
SELECT id AS genre_id, list_sort(list(name)) AS names, count(*) AS name_count
FROM lookup
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) >= 2
