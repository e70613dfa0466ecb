WITH versions AS (
    SELECT DISTINCT record.Id AS Id, record.UpdatedDate AS u, record.Price AS price
    FROM movie_feed
    WHERE record IS NOT NULL AND record.Id IS NOT NULL AND record.UpdatedDate IS NOT NULL
),
linked AS (
    SELECT Id, u, price,
           lag(price) OVER w AS old_price,
           row_number() OVER w AS n
    FROM versions
    WINDOW w AS (PARTITION BY Id ORDER BY u, price ASC NULLS FIRST)
)
SELECT Id, u AS updated_at, old_price, price AS new_price
FROM linked
WHERE n > 1 AND old_price IS DISTINCT FROM price
