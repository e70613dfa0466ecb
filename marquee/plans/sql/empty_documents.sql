SELECT doc_id, file_name, landed_at,
       CASE WHEN movie IS NULL THEN 'null' ELSE 'empty' END AS state
FROM movie_docs
WHERE movie IS NULL OR len(movie) = 0
