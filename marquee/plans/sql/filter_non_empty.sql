WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
elements AS (
    SELECT doc_id, pos, generate_subscripts(m.genres, 1) AS element_pos, unnest(m.genres) AS g
    FROM records
)
SELECT doc_id, CAST(pos AS INTEGER) AS pos, CAST(element_pos AS INTEGER) AS element_pos, g.id AS id, g.name AS name
FROM elements
WHERE g.name IS NOT NULL AND g.name <> ''
