WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
latest AS (
    SELECT row_number() OVER () AS movie, year(m.ReleaseDate) AS release_year, m.genres AS genres,
           CAST(greatest(m.Budget, 1000000) AS DECIMAL(30, 6)) AS budget, CAST(m.Revenue AS DECIMAL(30, 6)) AS revenue
    FROM (
        SELECT m, row_number() OVER (PARTITION BY m.Id ORDER BY m.UpdatedDate DESC NULLS LAST,
                                     landed_at DESC, doc_id DESC, pos DESC) AS rn
        FROM records WHERE m.Id IS NOT NULL)
    WHERE rn = 1 AND m.ReleaseDate IS NOT NULL AND m.Budget IS NOT NULL AND m.Revenue IS NOT NULL
),
listed AS (
    SELECT DISTINCT movie, release_year, g.id AS genre_id, budget, revenue
    FROM (SELECT *, unnest(genres) AS g FROM latest) WHERE g.id IS NOT NULL
),
levels AS (
    SELECT 'genre' AS level, release_year, genre_id, count(*) AS movies, sum(budget) AS budget, sum(revenue) AS revenue
    FROM listed GROUP BY ALL
    UNION ALL SELECT 'year', release_year, NULL, count(*), sum(budget), sum(revenue) FROM latest GROUP BY ALL
    UNION ALL SELECT 'total', NULL, NULL, count(*), sum(budget), sum(revenue) FROM latest HAVING count(*) > 0
)
SELECT level, CAST(release_year AS INTEGER) AS release_year, genre_id, movies, CAST(budget AS DOUBLE) AS budget,
       CAST(revenue AS DOUBLE) AS revenue, CAST(revenue AS DOUBLE) / CAST(budget AS DOUBLE) AS revenue_per_budget
FROM levels
