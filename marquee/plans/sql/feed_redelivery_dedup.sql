WITH messages AS (SELECT DISTINCT ON (msg_id) * FROM movie_feed ORDER BY msg_id)
SELECT msg_id, topic_partition, published_at, movie_id, record.BackdropUrl AS BackdropUrl, record.Budget AS Budget, record.CreatedBy AS CreatedBy, record.CreatedDate AS CreatedDate, record.Id AS Id, record.ImdbUrl AS ImdbUrl, record.OriginalLanguage AS OriginalLanguage, record.Overview AS Overview, record.PosterUrl AS PosterUrl, record.Price AS Price, record.ReleaseDate AS ReleaseDate, record.Revenue AS Revenue, record.RunTime AS RunTime, record.Tagline AS Tagline, record.Title AS Title, record.TmdbUrl AS TmdbUrl, record.UpdatedBy AS UpdatedBy, record.UpdatedDate AS UpdatedDate, record.genres AS genres
FROM messages
