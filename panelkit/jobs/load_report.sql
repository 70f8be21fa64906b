-- Per member: loaded or missing, observation count and the last fetch message.
WITH {panel},
m AS (SELECT DISTINCT ON (comparison_id, position) * FROM comparison_members),
c AS (
    SELECT m.comparison_id, m.position, count(p.ts) AS n_obs
    FROM m LEFT JOIN panel p ON p.code = m.code
        AND (m.start_date IS NULL OR p.ts >= m.start_date) AND (m.end_date IS NULL OR p.ts <= m.end_date)
    GROUP BY m.comparison_id, m.position
),
lf AS (
    SELECT code, message FROM (
        SELECT code, message, row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM fetches) WHERE rn = 1
)
SELECT m.comparison_id, m.position, m.code,
       CASE WHEN c.n_obs > 0 THEN 'loaded' ELSE 'missing' END AS status,
       c.n_obs,
       CASE WHEN c.n_obs > 0 THEN NULL ELSE lf.message END AS message
FROM m JOIN c USING (comparison_id, position) LEFT JOIN lf ON lf.code = m.code
