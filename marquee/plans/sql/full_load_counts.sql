WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
flagged AS (
    SELECT m, count(*) OVER (PARTITION BY m IS NULL, m.BackdropUrl, m.Budget, m.CreatedBy, m.CreatedDate, m.Id, m.ImdbUrl, m.OriginalLanguage, m.Overview, m.PosterUrl, m.Price, m.ReleaseDate, m.Revenue, m.RunTime, m.Tagline, m.Title, m.TmdbUrl, m.UpdatedBy, m.UpdatedDate, m.genres) AS copies
    FROM records
)
SELECT count(*) FILTER (WHERE m.RunTime >= 0) AS loaded,
       count(*) FILTER (WHERE m.RunTime < 0) AS quarantined,
       count(*) FILTER (WHERE m.RunTime IS NULL) AS unclassified,
       count(*) FILTER (WHERE m.RunTime IS NOT NULL AND m.Budget < 1000000) AS budget_repaired,
       count(*) FILTER (WHERE m IS NOT NULL AND copies > 1) AS duplicate_rows
FROM flagged
