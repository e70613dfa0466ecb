WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
)
SELECT doc_id, pos, Id, reasons FROM (
    SELECT doc_id, CAST(pos AS INTEGER) AS pos, m.Id AS Id,
           list_filter([CASE WHEN m.Budget < 1000000 THEN 'budget_low' END,
                        CASE WHEN m.Budget IS NULL THEN 'budget_missing' END,
                        CASE WHEN m.RunTime IS NULL THEN 'runtime_missing' END,
                        CASE WHEN m.RunTime < 0 THEN 'runtime_negative' END], lambda x: x IS NOT NULL) AS reasons
    FROM records)
WHERE len(reasons) > 0
