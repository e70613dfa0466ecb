WITH messages AS (SELECT DISTINCT ON (msg_id) * FROM movie_feed ORDER BY msg_id)
SELECT msg_id, record.Id AS Id,
       CASE WHEN record.RunTime >= 0 THEN 'clean' WHEN record.RunTime < 0 THEN 'repaired' ELSE 'unclassified' END AS split,
       abs(record.RunTime) AS runtime,
       CASE WHEN record.Budget < 1000000 THEN 1000000.0 ELSE record.Budget END AS budget
FROM messages
WHERE record IS NOT NULL
