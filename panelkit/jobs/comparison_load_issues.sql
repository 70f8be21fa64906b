-- Every comparison's missing members with the latest error of their code.
WITH {panel},
m AS (SELECT DISTINCT ON (comparison_id, position) * FROM comparison_members),
state AS (
    SELECT m.comparison_id, m.position, m.code,
           NOT EXISTS (FROM panel p WHERE p.code = m.code AND p.ts >= coalesce(m.start_date, p.ts)
                       AND p.ts <= coalesce(m.end_date, p.ts)) AS missing
    FROM m
),
counted AS (
    SELECT *, CAST(count(*) OVER c AS INTEGER) AS n_members,
           CAST(count(*) FILTER (missing) OVER c AS INTEGER) AS n_missing
    FROM state WINDOW c AS (PARTITION BY comparison_id)
),
errors AS (
    SELECT * FROM fetches WHERE status = 'error'
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT c.comparison_id, c.position, c.code, n_members, n_missing,
       (SELECT count(*) FROM fetches f WHERE f.code = c.code) AS n_fetches,
       e.fetch_id AS error_fetch_id, e.fetched_at AS error_at, e.http_status, e.message
FROM counted c LEFT JOIN errors e ON e.code = c.code WHERE missing
