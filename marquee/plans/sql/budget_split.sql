WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
)
SELECT doc_id, CAST(pos AS INTEGER) AS pos, m.Budget AS budget,
       CASE WHEN m.Budget >= 1000000 THEN 'clean' WHEN m.Budget < 1000000 THEN 'quarantine' ELSE 'unclassified' END AS split,
       CASE WHEN m.Budget < 1000000 THEN 1000000.0 ELSE m.Budget END AS repaired_budget
FROM records
