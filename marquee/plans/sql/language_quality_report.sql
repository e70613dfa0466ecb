WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
)
SELECT m.OriginalLanguage AS language,
       count(*) AS movies,
       count(CASE WHEN m.RunTime < 0 THEN 1 END) AS runtime_repaired,
       count(CASE WHEN m.Budget < 1000000 THEN 1 END) AS budget_repaired,
       CAST(sum(abs(m.RunTime)) AS BIGINT) AS total_runtime,
       CAST(trunc(sum(CASE WHEN m.Budget < 1000000 THEN 1000000.0 ELSE m.Budget END)) AS BIGINT) AS total_budget
FROM records
WHERE m.RunTime IS NOT NULL
GROUP BY m.OriginalLanguage
