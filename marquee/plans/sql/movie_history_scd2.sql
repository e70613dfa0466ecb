WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
versions AS (
    SELECT m.Id AS Id, m, min({'landed_at': landed_at, 'doc_id': doc_id, 'pos': pos}) AS first
    FROM records WHERE m.Id IS NOT NULL
    GROUP BY m.Id, m
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY Id ORDER BY first) AS version,
           lead(first.landed_at) OVER (PARTITION BY Id ORDER BY first) AS valid_to
    FROM versions
)
SELECT Id, CAST(version AS INTEGER) AS version, m.BackdropUrl AS BackdropUrl, m.Budget AS Budget, m.CreatedBy AS CreatedBy, m.CreatedDate AS CreatedDate, m.ImdbUrl AS ImdbUrl, m.OriginalLanguage AS OriginalLanguage, m.Overview AS Overview, m.PosterUrl AS PosterUrl, m.Price AS Price, m.ReleaseDate AS ReleaseDate, m.Revenue AS Revenue, m.RunTime AS RunTime, m.Tagline AS Tagline, m.Title AS Title, m.TmdbUrl AS TmdbUrl, m.UpdatedBy AS UpdatedBy, m.UpdatedDate AS UpdatedDate, m.genres AS genres,
       first.landed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM numbered
