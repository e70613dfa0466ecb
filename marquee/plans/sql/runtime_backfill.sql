WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
bronze AS (
    SELECT CAST(row_number() OVER (ORDER BY m IS NULL DESC, m.BackdropUrl ASC NULLS FIRST, m.Budget ASC NULLS FIRST, m.CreatedBy ASC NULLS FIRST, m.CreatedDate ASC NULLS FIRST, m.Id ASC NULLS FIRST, m.ImdbUrl ASC NULLS FIRST, m.OriginalLanguage ASC NULLS FIRST, m.Overview ASC NULLS FIRST, m.PosterUrl ASC NULLS FIRST, m.Price ASC NULLS FIRST, m.ReleaseDate ASC NULLS FIRST, m.Revenue ASC NULLS FIRST, m.RunTime ASC NULLS FIRST, m.Tagline ASC NULLS FIRST, m.Title ASC NULLS FIRST, m.TmdbUrl ASC NULLS FIRST, m.UpdatedBy ASC NULLS FIRST, m.UpdatedDate ASC NULLS FIRST, m.genres ASC NULLS FIRST) AS BIGINT) AS surrogateKEY, m
    FROM records
),
donors AS (
    SELECT m.Id AS Id, abs(m.RunTime) AS runtime,
           row_number() OVER (PARTITION BY m.Id ORDER BY m.UpdatedDate DESC NULLS LAST, surrogateKEY) AS rn
    FROM bronze WHERE m.Id IS NOT NULL AND m.RunTime IS NOT NULL
)
SELECT surrogateKEY, m.Id AS Id, runtime AS filled_runtime, CASE WHEN runtime IS NULL THEN 'new' ELSE 'loaded' END AS status
FROM bronze LEFT JOIN donors ON donors.Id = m.Id AND rn = 1
WHERE m.RunTime IS NULL
