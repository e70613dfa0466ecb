WITH messages AS (SELECT DISTINCT ON (msg_id) * FROM movie_feed ORDER BY msg_id)
SELECT time_bucket(INTERVAL 1 HOUR, published_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, published_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS messages, count(DISTINCT record.Id) AS movies,
       count(*) FILTER (WHERE record.RunTime < 0) AS negative_runtime
FROM messages
GROUP BY 1, 2
