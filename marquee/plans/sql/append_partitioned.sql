WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
)
SELECT doc_id, CAST(pos AS INTEGER) AS pos, landed_at, m.BackdropUrl AS BackdropUrl, m.Budget AS Budget, m.CreatedBy AS CreatedBy, m.CreatedDate AS CreatedDate, m.Id AS Id, m.ImdbUrl AS ImdbUrl, m.OriginalLanguage AS OriginalLanguage, m.PosterUrl AS PosterUrl, m.Price AS Price, m.ReleaseDate AS ReleaseDate, m.Revenue AS Revenue, m.RunTime AS RunTime, m.Tagline AS Tagline, m.Title AS Title, m.TmdbUrl AS TmdbUrl, m.UpdatedBy AS UpdatedBy, m.UpdatedDate AS UpdatedDate, m.genres AS genres, CAST(timezone('UTC', landed_at) AS DATE) AS p_landdate
FROM records
