WITH dated AS (
    SELECT doc_id, file_name, landed_at,
           TRY_CAST(replace(nullif(regexp_extract(file_name, '(\d{4}/\d{2}/\d{2}|\d{4}-\d{2}-\d{2})', 1), ''), '/', '-') AS DATE) AS path_date
    FROM movie_docs
)
SELECT doc_id, file_name, path_date, landed_at,
       CAST(date_diff('day', path_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS lag_days
FROM dated
WHERE path_date IS NOT NULL
  AND date_diff('day', path_date, CAST(timezone('UTC', landed_at) AS DATE)) >= 2
