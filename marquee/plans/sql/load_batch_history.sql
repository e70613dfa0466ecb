WITH docs AS (
    SELECT doc_id, movie, landed_at AT TIME ZONE 'UTC' AS landed FROM movie_docs
),
dated AS (
    SELECT doc_id, movie, date_trunc('month', landed) + INTERVAL 1 MONTH
           + CASE WHEN day(landed) > 15 THEN INTERVAL 12 HOUR ELSE INTERVAL 0 HOUR END AS ingest
    FROM docs
),
records AS (SELECT ingest, unnest(movie) AS m FROM dated),
counts AS (
    SELECT ingest, count(*) AS n, count(m.RunTime) AS silver, count(*) FILTER (WHERE m.RunTime < 0) AS quarantined
    FROM records GROUP BY ingest
)
SELECT CAST(ingest AS DATE) AS p_ingestdate, ingest AT TIME ZONE 'UTC' AS ingesttime, coalesce(n, 0) AS bronze_rows,
       coalesce(silver, 0) AS silver_rows, coalesce(quarantined, 0) AS quarantined_rows, coalesce(n - silver, 0) AS new_rows
FROM (SELECT DISTINCT ingest FROM dated) LEFT JOIN counts USING (ingest)
