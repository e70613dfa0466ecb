WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
batches AS (
    SELECT m, CASE WHEN landed_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 1 ELSE 2 END AS batch FROM records
),
sizes AS (SELECT count(*) AS n, count(*) FILTER (WHERE batch = 1) AS n1 FROM batches),
keyed AS (
    SELECT m, batch,
           row_number() OVER (PARTITION BY batch ORDER BY m IS NULL DESC, m.BackdropUrl ASC NULLS FIRST, m.Budget ASC NULLS FIRST, m.CreatedBy ASC NULLS FIRST, m.CreatedDate ASC NULLS FIRST, m.Id ASC NULLS FIRST, m.ImdbUrl ASC NULLS FIRST, m.OriginalLanguage ASC NULLS FIRST, m.Overview ASC NULLS FIRST, m.PosterUrl ASC NULLS FIRST, m.Price ASC NULLS FIRST, m.ReleaseDate ASC NULLS FIRST, m.Revenue ASC NULLS FIRST, m.RunTime ASC NULLS FIRST, m.Tagline ASC NULLS FIRST, m.Title ASC NULLS FIRST, m.TmdbUrl ASC NULLS FIRST, m.UpdatedBy ASC NULLS FIRST, m.UpdatedDate ASC NULLS FIRST, m.genres ASC NULLS FIRST)
           + CASE WHEN batch = 1 THEN (SELECT n FROM sizes) ELSE (SELECT n1 FROM sizes) END AS surrogateKEY
    FROM batches
)
SELECT CAST(surrogateKEY AS BIGINT) AS surrogateKEY, m.BackdropUrl AS BackdropUrl, m.Budget AS Budget, m.CreatedBy AS CreatedBy, m.CreatedDate AS CreatedDate, m.Id AS Id, m.ImdbUrl AS ImdbUrl, m.OriginalLanguage AS OriginalLanguage, m.Overview AS Overview, m.PosterUrl AS PosterUrl, m.Price AS Price, m.ReleaseDate AS ReleaseDate, m.Revenue AS Revenue, m.RunTime AS RunTime, m.Tagline AS Tagline, m.Title AS Title, m.TmdbUrl AS TmdbUrl, m.UpdatedBy AS UpdatedBy, m.UpdatedDate AS UpdatedDate, m.genres AS genres,
       CASE WHEN batch = 1 THEN TIMESTAMPTZ '2026-07-02 00:00:00+00' ELSE TIMESTAMPTZ '2026-07-01 12:00:00+00' END AS ingesttime,
       CASE WHEN m.RunTime >= 0 THEN 'loaded' WHEN m.RunTime < 0 THEN 'quarantined' ELSE 'new' END AS status,
       CASE WHEN batch = 1 THEN DATE '2026-07-02' ELSE DATE '2026-07-01' END AS p_ingestdate,
       CAST(NULL AS VARCHAR) AS dup_status
FROM keyed
