WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
elements AS (SELECT m.Id AS movie_id, unnest(m.genres) AS g FROM records)
SELECT 'bronze' AS table_name, 'p_ingestdate' AS partition_column, (SELECT count(*) FROM records) AS row_count
UNION ALL SELECT 'silver', 'p_ingestdate', (SELECT count(*) FROM records WHERE m.RunTime IS NOT NULL)
UNION ALL SELECT 'genre', NULL, (SELECT count(*) FROM (SELECT DISTINCT g.id, g.name FROM elements WHERE g.name IS NOT NULL AND g.name <> ''))
UNION ALL SELECT 'movieGenre', NULL, (SELECT count(*) FROM elements)
UNION ALL SELECT 'languageLookup', NULL, (SELECT count(DISTINCT m.OriginalLanguage) + max(CASE WHEN m.OriginalLanguage IS NULL THEN 1 ELSE 0 END) FROM records)
