WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
)
SELECT m.Id AS Id, count(DISTINCT m) AS versions, count(*) AS records
FROM records
WHERE m.Id IS NOT NULL
GROUP BY m.Id
HAVING count(DISTINCT m) >= 2
