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
SELECT surrogateKEY, CASE WHEN m.RunTime >= 0 THEN 'loaded' WHEN m.RunTime < 0 THEN 'quarantined' ELSE 'new' END AS status, CASE WHEN m IS NULL THEN NULL
            WHEN count(*) OVER (PARTITION BY m IS NULL, m.BackdropUrl, m.Budget, m.CreatedBy, m.CreatedDate, m.Id, m.ImdbUrl, m.OriginalLanguage, m.Overview, m.PosterUrl, m.Price, m.ReleaseDate, m.Revenue, m.RunTime, m.Tagline, m.Title, m.TmdbUrl, m.UpdatedBy, m.UpdatedDate, m.genres) > 1 THEN 'duplicated'
            ELSE 'non_duplicated' END AS dup_status
FROM bronze
