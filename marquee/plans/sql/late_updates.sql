WITH messages AS (SELECT DISTINCT ON (msg_id) * FROM movie_feed ORDER BY msg_id),
seen AS (
    SELECT msg_id, record.Id AS Id, published_at, record.UpdatedDate AS updated_at,
           max(record.UpdatedDate) OVER (PARTITION BY record.Id ORDER BY msg_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
    FROM messages
    WHERE record IS NOT NULL AND record.Id IS NOT NULL AND record.UpdatedDate IS NOT NULL
)
SELECT msg_id, Id, published_at, updated_at, newest_seen
FROM seen
WHERE updated_at < newest_seen
