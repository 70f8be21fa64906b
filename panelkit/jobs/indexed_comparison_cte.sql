cm AS (SELECT DISTINCT ON (comparison_id, position) * FROM comparison_members),
crs AS (
    SELECT cm.comparison_id, cm.position, cm.code, p.ts, p.value
    FROM cm JOIN panel p ON p.code = cm.code
    WHERE (cm.start_date IS NULL OR p.ts >= cm.start_date) AND (cm.end_date IS NULL OR p.ts <= cm.end_date)
),
cloaded AS (SELECT DISTINCT comparison_id, position FROM crs),
canchor AS (SELECT comparison_id, min(position) AS position FROM cloaded GROUP BY comparison_id),
cdates AS (SELECT crs.comparison_id, crs.ts FROM crs JOIN canchor USING (comparison_id, position)),
caligned AS (
    SELECT cm.comparison_id, cm.position, cm.code, cm.base_date,
           CASE WHEN regexp_replace(cm.label, '^\s+|\s+$', '', 'g') IS NULL
                     OR regexp_replace(cm.label, '^\s+|\s+$', '', 'g') = '' THEN cm.code
                ELSE regexp_replace(cm.label, '^\s+|\s+$', '', 'g') END AS series,
           d.ts, crs.value,
           row_number() OVER (PARTITION BY cm.comparison_id, cm.position ORDER BY d.ts) AS pos
    FROM cm JOIN cloaded l ON l.comparison_id = cm.comparison_id AND l.position = cm.position
    JOIN cdates d ON d.comparison_id = cm.comparison_id
    LEFT JOIN crs ON crs.comparison_id = cm.comparison_id AND crs.position = cm.position AND crs.ts = d.ts
),
cnb AS (
    SELECT *,
        max(CASE WHEN value IS NOT NULL THEN pos END) OVER (PARTITION BY comparison_id, position
            ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_pos,
        min(CASE WHEN value IS NOT NULL THEN pos END) OVER (PARTITION BY comparison_id, position
            ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_pos
    FROM caligned
),
cfilled AS (
    SELECT n.comparison_id, n.position, n.code, n.series, n.base_date, n.ts,
        coalesce(n.value,
            CASE WHEN n.prev_pos IS NOT NULL AND n.next_pos IS NOT NULL
                 THEN a.value + (b.value - a.value) * (n.pos - n.prev_pos) / (n.next_pos - n.prev_pos)
                 WHEN n.prev_pos IS NOT NULL THEN a.value END) AS value
    FROM cnb n
    LEFT JOIN caligned a ON a.comparison_id = n.comparison_id AND a.position = n.position AND a.pos = n.prev_pos
    LEFT JOIN caligned b ON b.comparison_id = n.comparison_id AND b.position = n.position AND b.pos = n.next_pos
),
cbase AS (
    SELECT comparison_id, position, value AS base FROM (
        SELECT *, row_number() OVER (PARTITION BY comparison_id, position
                                     ORDER BY abs(ts - base_date), ts - base_date DESC) AS rn
        FROM cfilled) WHERE rn = 1
),
indexed AS (
    SELECT f.comparison_id, f.position, f.series, f.code, f.ts, f.value,
           CASE WHEN b.base <> 0 THEN f.value / b.base * 100 END AS "index"
    FROM cfilled f JOIN cbase b USING (comparison_id, position)
)
