-- Each comparison member's panel rows within its inclusive date range.
WITH {panel},
m AS (SELECT DISTINCT ON (comparison_id, position) * FROM comparison_members)
SELECT m.comparison_id, m.position, m.code, p.ts, p.value
FROM m JOIN panel p ON p.code = m.code
WHERE (m.start_date IS NULL OR p.ts >= m.start_date) AND (m.end_date IS NULL OR p.ts <= m.end_date)
