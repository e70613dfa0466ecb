WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
listed AS (
    SELECT doc_id, pos, m.Id AS Id, m.OriginalLanguage AS language,
           unnest(list_distinct(list_filter(list_transform(m.genres, lambda g: g.id), lambda x: x IS NOT NULL))) AS genre_id
    FROM records
)
SELECT genre_id, count(DISTINCT Id) AS movies, count(*) AS records
FROM listed
GROUP BY genre_id
