WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
)
SELECT CAST(row_number() OVER (ORDER BY name ASC NULLS FIRST) AS BIGINT) AS language_id, name
FROM (SELECT DISTINCT m.OriginalLanguage AS name FROM records)
