WITH records AS (
    SELECT doc_id, file_name, landed_at, pos, m
    FROM (SELECT doc_id, file_name, landed_at,
                 generate_subscripts(movie, 1) AS pos, unnest(movie) AS m
          FROM movie_docs)
),
docs_latest AS (
    SELECT * FROM (
        SELECT m, doc_id, row_number() OVER (PARTITION BY m.Id ORDER BY m.UpdatedDate DESC NULLS LAST,
                                                landed_at DESC, doc_id DESC, pos DESC) AS rn
        FROM records WHERE m.Id IS NOT NULL)
    WHERE rn = 1
),
messages AS (SELECT DISTINCT ON (msg_id) * FROM movie_feed ORDER BY msg_id),
feed_latest AS (
    SELECT * FROM (
        SELECT record AS f, row_number() OVER (PARTITION BY record.Id ORDER BY record.UpdatedDate DESC NULLS LAST,
                                               msg_id DESC) AS rn
        FROM messages WHERE record IS NOT NULL AND record.Id IS NOT NULL)
    WHERE rn = 1
)
SELECT d.m.Id AS Id, d.m.UpdatedDate AS docs_updated, f.f.UpdatedDate AS feed_updated,
       CASE WHEN d.m.UpdatedDate IS NULL AND f.f.UpdatedDate IS NULL THEN 'tie'
            WHEN d.m.UpdatedDate IS NULL THEN 'feed'
            WHEN f.f.UpdatedDate IS NULL THEN 'docs'
            WHEN f.f.UpdatedDate > d.m.UpdatedDate THEN 'feed'
            WHEN d.m.UpdatedDate > f.f.UpdatedDate THEN 'docs'
            ELSE 'tie' END AS newer_source
FROM docs_latest d JOIN feed_latest f ON d.m.Id = f.f.Id
WHERE d.m.BackdropUrl IS DISTINCT FROM f.f.BackdropUrl OR d.m.Budget IS DISTINCT FROM f.f.Budget OR d.m.CreatedBy IS DISTINCT FROM f.f.CreatedBy OR d.m.CreatedDate IS DISTINCT FROM f.f.CreatedDate OR d.m.ImdbUrl IS DISTINCT FROM f.f.ImdbUrl OR d.m.OriginalLanguage IS DISTINCT FROM f.f.OriginalLanguage OR d.m.Overview IS DISTINCT FROM f.f.Overview OR d.m.PosterUrl IS DISTINCT FROM f.f.PosterUrl OR d.m.Price IS DISTINCT FROM f.f.Price OR d.m.ReleaseDate IS DISTINCT FROM f.f.ReleaseDate OR d.m.Revenue IS DISTINCT FROM f.f.Revenue OR d.m.RunTime IS DISTINCT FROM f.f.RunTime OR d.m.Tagline IS DISTINCT FROM f.f.Tagline OR d.m.Title IS DISTINCT FROM f.f.Title OR d.m.TmdbUrl IS DISTINCT FROM f.f.TmdbUrl OR d.m.UpdatedBy IS DISTINCT FROM f.f.UpdatedBy OR d.m.UpdatedDate IS DISTINCT FROM f.f.UpdatedDate OR d.m.genres IS DISTINCT FROM f.f.genres
