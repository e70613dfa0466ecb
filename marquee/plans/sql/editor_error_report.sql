WITH versions AS (
    SELECT row_number() OVER () AS version, record.Id AS Id, record.UpdatedDate AS u,
           nullif(translate(trim(record.UpdatedBy), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS editor,
           coalesce(record.RunTime < 0, false) AS bad_runtime,
           coalesce(record.Budget < 1000000, false) AS bad_budget
    FROM (SELECT DISTINCT record FROM movie_feed)
    WHERE record.Id IS NOT NULL AND record.UpdatedDate IS NOT NULL
),
compared AS (
    SELECT v.version, bool_or(p.bad_runtime) AS runtime_before, bool_or(p.bad_budget) AS budget_before
    FROM versions v
    JOIN versions p ON p.Id = v.Id
     AND p.u = (SELECT max(o.u) FROM versions o WHERE o.Id = v.Id AND o.u < v.u)
    GROUP BY v.version
)
SELECT editor, count(*) AS versions,
       count(*) FILTER (WHERE bad_runtime AND NOT runtime_before) AS runtime_errors,
       count(*) FILTER (WHERE bad_budget AND NOT budget_before) AS budget_errors
FROM versions LEFT JOIN compared USING (version)
GROUP BY editor
