WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
)
SELECT doc_id, CAST(pos AS INTEGER) AS pos, m.RunTime AS runtime,
       CASE WHEN m.RunTime >= 0 THEN 'clean' WHEN m.RunTime < 0 THEN 'quarantine' ELSE 'unclassified' END AS split,
       abs(m.RunTime) AS repaired_runtime
FROM records
