WITH messages AS (SELECT DISTINCT ON (msg_id) * FROM movie_feed ORDER BY msg_id),
ordered AS (
    SELECT record.Id AS Id, record.UpdatedDate AS u, record.UpdatedBy AS editor, msg_id,
           lag(record.UpdatedDate) OVER (PARTITION BY record.Id ORDER BY record.UpdatedDate, msg_id) AS prev_u
    FROM messages
    WHERE record IS NOT NULL AND record.Id IS NOT NULL AND record.UpdatedDate IS NOT NULL
),
marked AS (
    SELECT *, sum(CASE WHEN prev_u IS NULL OR u - prev_u > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY Id ORDER BY u, msg_id ROWS UNBOUNDED PRECEDING) AS session
    FROM ordered
)
SELECT Id, min(u) AS session_start, max(u) AS session_end, count(*) AS updates, count(DISTINCT editor) AS editors
FROM marked
GROUP BY Id, session
