SELECT CAST(row_number() OVER (ORDER BY record IS NULL DESC, record.BackdropUrl ASC NULLS FIRST, record.Budget ASC NULLS FIRST, record.CreatedBy ASC NULLS FIRST, record.CreatedDate ASC NULLS FIRST, record.Id ASC NULLS FIRST, record.ImdbUrl ASC NULLS FIRST, record.OriginalLanguage ASC NULLS FIRST, record.Overview ASC NULLS FIRST, record.PosterUrl ASC NULLS FIRST, record.Price ASC NULLS FIRST, record.ReleaseDate ASC NULLS FIRST, record.Revenue ASC NULLS FIRST, record.RunTime ASC NULLS FIRST, record.Tagline ASC NULLS FIRST, record.Title ASC NULLS FIRST, record.TmdbUrl ASC NULLS FIRST, record.UpdatedBy ASC NULLS FIRST, record.UpdatedDate ASC NULLS FIRST, record.genres ASC NULLS FIRST) AS BIGINT) AS surrogateKEY,
       record.BackdropUrl AS BackdropUrl, record.Budget AS Budget, record.CreatedBy AS CreatedBy, record.CreatedDate AS CreatedDate, record.Id AS Id, record.ImdbUrl AS ImdbUrl, record.OriginalLanguage AS OriginalLanguage, record.Overview AS Overview, record.PosterUrl AS PosterUrl, record.Price AS Price, record.ReleaseDate AS ReleaseDate, record.Revenue AS Revenue, record.RunTime AS RunTime, record.Tagline AS Tagline, record.Title AS Title, record.TmdbUrl AS TmdbUrl, record.UpdatedBy AS UpdatedBy, record.UpdatedDate AS UpdatedDate, record.genres AS genres
FROM movie_feed
