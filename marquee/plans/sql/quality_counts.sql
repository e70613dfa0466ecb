WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
freq AS (SELECT count(*) AS copies FROM records GROUP BY m.BackdropUrl, m.Budget, m.CreatedBy, m.CreatedDate, m.Id, m.ImdbUrl, m.OriginalLanguage, m.Overview, m.PosterUrl, m.Price, m.ReleaseDate, m.Revenue, m.RunTime, m.Tagline, m.Title, m.TmdbUrl, m.UpdatedBy, m.UpdatedDate, m.genres)
SELECT (SELECT count(*) FROM records) AS records,
       (SELECT count(*) FROM records WHERE m.RunTime >= 0) AS runtime_clean,
       (SELECT count(*) FROM records WHERE m.RunTime < 0) AS runtime_quarantined,
       (SELECT count(*) FROM records WHERE m.RunTime IS NULL) AS runtime_null,
       (SELECT count(*) FROM records WHERE m.Budget >= 1000000) AS budget_clean,
       (SELECT count(*) FROM records WHERE m.Budget < 1000000) AS budget_low,
       (SELECT count(*) FROM records WHERE m.Budget IS NULL) AS budget_null,
       (SELECT count(*) FROM records WHERE m.RunTime >= 0 AND m.Budget >= 1000000) AS both_pass,
       (SELECT count(*) FROM freq WHERE copies >= 2) AS duplicate_groups,
       (SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) FROM freq WHERE copies >= 2) AS duplicate_rows,
       (SELECT count(*) FROM freq WHERE copies = 1) AS unique_records
