WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
docs_latest AS (
    SELECT * FROM (
        SELECT m, doc_id, row_number() OVER (PARTITION BY m.Id ORDER BY m.UpdatedDate DESC NULLS LAST,
                                                landed_at DESC, doc_id DESC, pos DESC) AS rn
        FROM records WHERE m.Id IS NOT NULL)
    WHERE rn = 1
)
SELECT m.Id AS Id, m.BackdropUrl AS BackdropUrl, m.Budget AS Budget, m.CreatedBy AS CreatedBy, m.CreatedDate AS CreatedDate, m.ImdbUrl AS ImdbUrl, m.OriginalLanguage AS OriginalLanguage, m.Overview AS Overview, m.PosterUrl AS PosterUrl, m.Price AS Price, m.ReleaseDate AS ReleaseDate, m.Revenue AS Revenue, m.RunTime AS RunTime, m.Tagline AS Tagline, m.Title AS Title, m.TmdbUrl AS TmdbUrl, m.UpdatedBy AS UpdatedBy, m.UpdatedDate AS UpdatedDate, m.genres AS genres, doc_id
FROM docs_latest
