WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
dated AS (SELECT m, landed_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AS later FROM records),
elements AS (SELECT m.Id AS movie_id, later, unnest(m.genres) AS g FROM dated),
languages AS (SELECT m.OriginalLanguage AS name, min(later) AS later FROM dated GROUP BY ALL)
SELECT 'genre' AS table_name, id AS row_id, name, CAST(NULL AS BIGINT) AS movie_id, CAST(NULL AS BIGINT) AS genre_id
FROM (SELECT DISTINCT g.id AS id, g.name AS name FROM elements WHERE g.name IS NOT NULL AND g.name <> '')
UNION ALL
SELECT 'movieGenre', CAST(row_number() OVER (ORDER BY later, movie_id ASC NULLS FIRST, g.id ASC NULLS FIRST) AS BIGINT),
       NULL, movie_id, g.id
FROM elements
UNION ALL
SELECT 'languageLookup', CAST(row_number() OVER (ORDER BY later, name ASC NULLS FIRST) AS BIGINT), name, NULL, NULL
FROM languages
