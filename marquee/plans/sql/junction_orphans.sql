WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
elements AS (SELECT m.Id AS movie_id, unnest(m.genres) AS g FROM records),
lookup AS (SELECT DISTINCT g.id AS id FROM elements WHERE g.name IS NOT NULL AND g.name <> '' AND g.id IS NOT NULL)
SELECT g.id AS genre_id, count(*) AS junction_rows
FROM elements
WHERE g.id IS NULL OR g.id NOT IN (SELECT id FROM lookup)
GROUP BY g.id
