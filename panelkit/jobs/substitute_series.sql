-- For every missing member, the series of its area and of a loaded member's measure with most dates.
WITH {panel},
m AS (SELECT DISTINCT ON (comparison_id, position) * FROM comparison_members),
rs AS (
    SELECT m.comparison_id, m.position, m.code, p.ts FROM m JOIN panel p ON p.code = m.code
    WHERE p.ts >= coalesce(m.start_date, p.ts) AND p.ts <= coalesce(m.end_date, p.ts)
),
missing AS (SELECT * FROM m WHERE NOT EXISTS (FROM rs WHERE rs.comparison_id = m.comparison_id AND rs.position = m.position)),
dates AS (
    SELECT comparison_id, ts FROM rs
    WHERE position = (SELECT min(position) FROM rs r WHERE r.comparison_id = rs.comparison_id)
),
counted AS (
    SELECT x.comparison_id, x.position, s.code AS substitute,
           (SELECT count(*) FROM dates d JOIN panel p ON p.ts = d.ts
            WHERE d.comparison_id = x.comparison_id AND p.code = s.code AND p.value IS NOT NULL) AS n_dates
    FROM missing x JOIN areas a ON lower(trim(a.area_name)) = lower(trim(x.label))
    JOIN series_meta s ON s.area_code = a.area_code
    WHERE s.measure IN (SELECT measure FROM rs JOIN series_meta sm ON sm.code = rs.code WHERE rs.comparison_id = x.comparison_id)
      AND s.code NOT IN (SELECT code FROM m WHERE m.comparison_id = x.comparison_id)
),
best AS (
    SELECT * FROM counted WHERE n_dates > 0
    QUALIFY row_number() OVER (PARTITION BY comparison_id, position ORDER BY n_dates DESC, substitute) = 1
)
SELECT x.comparison_id, x.position, x.code, b.substitute, CAST(coalesce(b.n_dates, 0) AS INTEGER) AS n_dates
FROM missing x LEFT JOIN best b USING (comparison_id, position)
