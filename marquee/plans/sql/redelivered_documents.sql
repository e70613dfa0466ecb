SELECT file_name, count(*) AS deliveries, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed, list_sort(list(doc_id)) AS doc_ids
FROM movie_docs
GROUP BY file_name, movie
HAVING count(*) >= 2
