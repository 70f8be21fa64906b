-- Every loaded comparison member on the dates of its anchor (lowest loaded position).
WITH {panel},
m AS (SELECT DISTINCT ON (comparison_id, position) * FROM comparison_members),
rs AS (
    SELECT m.comparison_id, m.position, m.code, p.ts, p.value
    FROM m JOIN panel p ON p.code = m.code
    WHERE (m.start_date IS NULL OR p.ts >= m.start_date) AND (m.end_date IS NULL OR p.ts <= m.end_date)
),
loaded AS (SELECT DISTINCT comparison_id, position, code FROM rs),
anchor AS (SELECT comparison_id, min(position) AS position FROM loaded GROUP BY comparison_id),
dates AS (SELECT rs.comparison_id, rs.ts FROM rs JOIN anchor USING (comparison_id, position))
SELECT l.comparison_id, l.position, l.code, d.ts, rs.value
FROM loaded l JOIN dates d ON d.comparison_id = l.comparison_id
LEFT JOIN rs ON rs.comparison_id = l.comparison_id AND rs.position = l.position AND rs.ts = d.ts
