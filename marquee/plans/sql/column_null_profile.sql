WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
)
SELECT 'BackdropUrl' AS field, count(*) AS records, count(*) FILTER (WHERE m.BackdropUrl IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(m.BackdropUrl, '[ \t\n\x0B\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS BIGINT) AS blanks FROM records
UNION ALL
SELECT 'Budget' AS field, count(*) AS records, count(*) FILTER (WHERE m.Budget IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM records
UNION ALL
SELECT 'CreatedBy' AS field, count(*) AS records, count(*) FILTER (WHERE m.CreatedBy IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(m.CreatedBy, '[ \t\n\x0B\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS BIGINT) AS blanks FROM records
UNION ALL
SELECT 'CreatedDate' AS field, count(*) AS records, count(*) FILTER (WHERE m.CreatedDate IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM records
UNION ALL
SELECT 'Id' AS field, count(*) AS records, count(*) FILTER (WHERE m.Id IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM records
UNION ALL
SELECT 'ImdbUrl' AS field, count(*) AS records, count(*) FILTER (WHERE m.ImdbUrl IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(m.ImdbUrl, '[ \t\n\x0B\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS BIGINT) AS blanks FROM records
UNION ALL
SELECT 'OriginalLanguage' AS field, count(*) AS records, count(*) FILTER (WHERE m.OriginalLanguage IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(m.OriginalLanguage, '[ \t\n\x0B\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS BIGINT) AS blanks FROM records
UNION ALL
SELECT 'Overview' AS field, count(*) AS records, count(*) FILTER (WHERE m.Overview IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(m.Overview, '[ \t\n\x0B\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS BIGINT) AS blanks FROM records
UNION ALL
SELECT 'PosterUrl' AS field, count(*) AS records, count(*) FILTER (WHERE m.PosterUrl IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(m.PosterUrl, '[ \t\n\x0B\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS BIGINT) AS blanks FROM records
UNION ALL
SELECT 'Price' AS field, count(*) AS records, count(*) FILTER (WHERE m.Price IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM records
UNION ALL
SELECT 'ReleaseDate' AS field, count(*) AS records, count(*) FILTER (WHERE m.ReleaseDate IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM records
UNION ALL
SELECT 'Revenue' AS field, count(*) AS records, count(*) FILTER (WHERE m.Revenue IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM records
UNION ALL
SELECT 'RunTime' AS field, count(*) AS records, count(*) FILTER (WHERE m.RunTime IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM records
UNION ALL
SELECT 'Tagline' AS field, count(*) AS records, count(*) FILTER (WHERE m.Tagline IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(m.Tagline, '[ \t\n\x0B\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS BIGINT) AS blanks FROM records
UNION ALL
SELECT 'Title' AS field, count(*) AS records, count(*) FILTER (WHERE m.Title IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(m.Title, '[ \t\n\x0B\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS BIGINT) AS blanks FROM records
UNION ALL
SELECT 'TmdbUrl' AS field, count(*) AS records, count(*) FILTER (WHERE m.TmdbUrl IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(m.TmdbUrl, '[ \t\n\x0B\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS BIGINT) AS blanks FROM records
UNION ALL
SELECT 'UpdatedBy' AS field, count(*) AS records, count(*) FILTER (WHERE m.UpdatedBy IS NULL) AS nulls, CAST(count(*) FILTER (WHERE regexp_full_match(m.UpdatedBy, '[ \t\n\x0B\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS BIGINT) AS blanks FROM records
UNION ALL
SELECT 'UpdatedDate' AS field, count(*) AS records, count(*) FILTER (WHERE m.UpdatedDate IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks FROM records
UNION ALL
SELECT 'genres' AS field, count(*) AS records, count(*) FILTER (WHERE m.genres IS NULL) AS nulls, CAST(count(*) FILTER (WHERE len(m.genres) = 0) AS BIGINT) AS blanks FROM records
