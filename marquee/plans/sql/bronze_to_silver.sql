WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
bronze AS (
    SELECT CAST(row_number() OVER (ORDER BY m IS NULL DESC, m.BackdropUrl ASC NULLS FIRST, m.Budget ASC NULLS FIRST, m.CreatedBy ASC NULLS FIRST, m.CreatedDate ASC NULLS FIRST, m.Id ASC NULLS FIRST, m.ImdbUrl ASC NULLS FIRST, m.OriginalLanguage ASC NULLS FIRST, m.Overview ASC NULLS FIRST, m.PosterUrl ASC NULLS FIRST, m.Price ASC NULLS FIRST, m.ReleaseDate ASC NULLS FIRST, m.Revenue ASC NULLS FIRST, m.RunTime ASC NULLS FIRST, m.Tagline ASC NULLS FIRST, m.Title ASC NULLS FIRST, m.TmdbUrl ASC NULLS FIRST, m.UpdatedBy ASC NULLS FIRST, m.UpdatedDate ASC NULLS FIRST, m.genres ASC NULLS FIRST) AS BIGINT) AS surrogateKEY, m
    FROM records
)
SELECT surrogateKEY, DATE '2026-07-01' AS p_ingestdate, m.BackdropUrl AS BackdropUrl, m.Budget AS Budget, m.CreatedBy AS CreatedBy, m.CreatedDate AS CreatedDate, m.Id AS Id, m.ImdbUrl AS ImdbUrl, m.OriginalLanguage AS OriginalLanguage, m.Overview AS Overview, m.PosterUrl AS PosterUrl, m.Price AS Price, m.ReleaseDate AS ReleaseDate, m.Revenue AS Revenue, abs(m.RunTime) AS RunTime, m.Tagline AS Tagline, m.Title AS Title, m.TmdbUrl AS TmdbUrl, m.UpdatedBy AS UpdatedBy, m.UpdatedDate AS UpdatedDate, m.genres AS genres
FROM bronze
WHERE m.RunTime IS NOT NULL
