WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
per_movie AS (
    SELECT m.OriginalLanguage AS language, m.Id AS Id, max(m.Budget) AS budget
    FROM records
    WHERE m.Id IS NOT NULL AND m.Budget IS NOT NULL
    GROUP BY ALL
)
SELECT language, CAST(budget_rank AS INTEGER) AS budget_rank, Id, budget FROM (
    SELECT *, row_number() OVER (PARTITION BY language ORDER BY budget DESC, Id ASC) AS budget_rank FROM per_movie)
WHERE budget_rank <= 3
