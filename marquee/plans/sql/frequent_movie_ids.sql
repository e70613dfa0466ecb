WITH messages AS (SELECT DISTINCT ON (msg_id) * FROM movie_feed ORDER BY msg_id),
per_id AS (SELECT record.Id AS Id, count(*) AS c FROM messages WHERE record.Id IS NOT NULL GROUP BY 1),
total AS (SELECT sum(c) AS n FROM per_id)
SELECT Id, CAST(c AS DOUBLE) AS approx_messages, c / n AS share
FROM per_id, total
WHERE c >= 0.01 * n
