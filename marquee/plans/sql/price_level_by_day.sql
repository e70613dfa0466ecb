WITH messages AS (
    SELECT DISTINCT msg_id, record.Id AS Id, record.UpdatedDate AS u, record.Price AS price,
           list_distinct(list_transform(record.genres, lambda g: g.id)) AS genre_ids
    FROM movie_feed
    WHERE record.Id IS NOT NULL AND record.UpdatedDate IS NOT NULL
),
days AS (
    SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day
),
in_force AS (
    SELECT day, price, genre_ids
    FROM days JOIN messages ON u < day + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY day, Id ORDER BY u DESC, msg_id DESC) = 1
),
listed AS (
    SELECT day, price, unnest(genre_ids) AS genre_id
    FROM in_force
    WHERE price IS NOT NULL
)
SELECT day, genre_id, count(*) AS movies, avg(price) AS average_price
FROM listed
WHERE genre_id IS NOT NULL
GROUP BY day, genre_id
