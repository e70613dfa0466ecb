WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
)
SELECT doc_id, pos, BackdropUrl, Budget, CreatedBy, CreatedDate, Id, ImdbUrl, OriginalLanguage, Overview, PosterUrl, Price, ReleaseDate, Revenue, RunTime, Tagline, Title, TmdbUrl, UpdatedBy, UpdatedDate, genres FROM (
    SELECT doc_id, CAST(pos AS INTEGER) AS pos, m.BackdropUrl AS BackdropUrl, m.Budget AS Budget, m.CreatedBy AS CreatedBy, m.CreatedDate AS CreatedDate, m.Id AS Id, m.ImdbUrl AS ImdbUrl, m.OriginalLanguage AS OriginalLanguage, m.Overview AS Overview, m.PosterUrl AS PosterUrl, m.Price AS Price, m.ReleaseDate AS ReleaseDate, m.Revenue AS Revenue, m.RunTime AS RunTime, m.Tagline AS Tagline, m.Title AS Title, m.TmdbUrl AS TmdbUrl, m.UpdatedBy AS UpdatedBy, m.UpdatedDate AS UpdatedDate, m.genres AS genres,
           count(*) OVER (PARTITION BY m.BackdropUrl, m.Budget, m.CreatedBy, m.CreatedDate, m.Id, m.ImdbUrl, m.OriginalLanguage, m.Overview, m.PosterUrl, m.Price, m.ReleaseDate, m.Revenue, m.RunTime, m.Tagline, m.Title, m.TmdbUrl, m.UpdatedBy, m.UpdatedDate, m.genres) AS copies
    FROM records)
WHERE copies = 1
