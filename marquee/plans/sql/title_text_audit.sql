WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
)
SELECT doc_id, pos, Id, issues FROM (
    SELECT doc_id, CAST(pos AS INTEGER) AS pos, m.Id AS Id,
           list_filter([CASE WHEN length(m.Title) > 200 THEN 'long' END,
                        CASE WHEN nfc_normalize(m.Title) <> m.Title THEN 'not_nfc' END,
                        CASE WHEN regexp_matches(m.Title, '^[ \t\n\x0B\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[ \t\n\x0B\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') THEN 'padded' END],
                       lambda x: x IS NOT NULL) AS issues
    FROM records
    WHERE m.Title IS NOT NULL)
WHERE len(issues) > 0
