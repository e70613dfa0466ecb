WITH messages AS (SELECT DISTINCT ON (msg_id) * FROM movie_feed ORDER BY msg_id)
SELECT Id, msg_id, r.BackdropUrl AS BackdropUrl, r.Budget AS Budget, r.CreatedBy AS CreatedBy, r.CreatedDate AS CreatedDate, r.ImdbUrl AS ImdbUrl, r.OriginalLanguage AS OriginalLanguage, r.Overview AS Overview, r.PosterUrl AS PosterUrl, r.Price AS Price, r.ReleaseDate AS ReleaseDate, r.Revenue AS Revenue, r.RunTime AS RunTime, r.Tagline AS Tagline, r.Title AS Title, r.TmdbUrl AS TmdbUrl, r.UpdatedBy AS UpdatedBy, r.UpdatedDate AS UpdatedDate, r.genres AS genres FROM (
    SELECT record.Id AS Id, msg_id, record AS r,
           row_number() OVER (PARTITION BY record.Id ORDER BY record.UpdatedDate DESC NULLS LAST, msg_id DESC) AS rn
    FROM messages WHERE record IS NOT NULL AND record.Id IS NOT NULL)
WHERE rn = 1
