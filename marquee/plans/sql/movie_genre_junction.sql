WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
elements AS (SELECT m.Id AS movie_id, unnest(m.genres) AS g FROM records)
SELECT CAST(row_number() OVER (ORDER BY movie_id ASC NULLS FIRST, g.id ASC NULLS FIRST) AS BIGINT) AS moviegenre_id,
       movie_id, g.id AS genre_id
FROM elements
