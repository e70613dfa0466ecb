WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
bronze AS (
    SELECT CAST(row_number() OVER (ORDER BY m IS NULL DESC, m.BackdropUrl ASC NULLS FIRST, m.Budget ASC NULLS FIRST, m.CreatedBy ASC NULLS FIRST, m.CreatedDate ASC NULLS FIRST, m.Id ASC NULLS FIRST, m.ImdbUrl ASC NULLS FIRST, m.OriginalLanguage ASC NULLS FIRST, m.Overview ASC NULLS FIRST, m.PosterUrl ASC NULLS FIRST, m.Price ASC NULLS FIRST, m.ReleaseDate ASC NULLS FIRST, m.Revenue ASC NULLS FIRST, m.RunTime ASC NULLS FIRST, m.Tagline ASC NULLS FIRST, m.Title ASC NULLS FIRST, m.TmdbUrl ASC NULLS FIRST, m.UpdatedBy ASC NULLS FIRST, m.UpdatedDate ASC NULLS FIRST, m.genres ASC NULLS FIRST) AS BIGINT) AS surrogateKEY, m
    FROM records
),
lookup AS (
    SELECT row_number() OVER (ORDER BY name ASC NULLS FIRST) AS language_id, name
    FROM (SELECT DISTINCT m.OriginalLanguage AS name FROM records)
)
SELECT b.surrogateKEY, b.m.OriginalLanguage AS OriginalLanguage, CAST(l.language_id AS BIGINT) AS language_id
FROM bronze b JOIN lookup l ON b.m.OriginalLanguage IS NOT DISTINCT FROM l.name
WHERE b.m.RunTime IS NOT NULL
