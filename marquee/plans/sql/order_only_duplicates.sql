WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
normalized AS (
    SELECT m, struct_update(m, genres := list_sort(m.genres, 'ASC', 'NULLS FIRST')) AS n
    FROM records WHERE m IS NOT NULL
)
SELECT n.BackdropUrl AS BackdropUrl, n.Budget AS Budget, n.CreatedBy AS CreatedBy, n.CreatedDate AS CreatedDate, n.Id AS Id, n.ImdbUrl AS ImdbUrl, n.OriginalLanguage AS OriginalLanguage, n.Overview AS Overview, n.PosterUrl AS PosterUrl, n.Price AS Price, n.ReleaseDate AS ReleaseDate, n.Revenue AS Revenue, n.RunTime AS RunTime, n.Tagline AS Tagline, n.Title AS Title, n.TmdbUrl AS TmdbUrl, n.UpdatedBy AS UpdatedBy, n.UpdatedDate AS UpdatedDate, n.genres AS genres, count(DISTINCT m) AS variants, count(*) AS records
FROM normalized
GROUP BY n
HAVING count(DISTINCT m) >= 2
