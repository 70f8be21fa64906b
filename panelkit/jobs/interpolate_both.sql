-- Linear fill by row position; both ends take the nearest non-null value.
WITH {panel},
p AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY ts) AS pos FROM panel),
n AS (
    SELECT *,
        max(CASE WHEN value IS NOT NULL THEN pos END) OVER (PARTITION BY code ORDER BY pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_pos,
        min(CASE WHEN value IS NOT NULL THEN pos END) OVER (PARTITION BY code ORDER BY pos
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_pos
    FROM p
),
v AS (
    SELECT n.*, a.value AS prev_v, b.value AS next_v
    FROM n LEFT JOIN p a ON a.code = n.code AND a.pos = n.prev_pos
           LEFT JOIN p b ON b.code = n.code AND b.pos = n.next_pos
)
SELECT code, ts,
    coalesce(value,
        CASE WHEN prev_pos IS NOT NULL AND next_pos IS NOT NULL
             THEN prev_v + (next_v - prev_v) * (pos - prev_pos) / (next_pos - prev_pos)
             WHEN prev_pos IS NOT NULL THEN prev_v
             ELSE next_v END) AS value,
    value IS NULL AND (prev_pos IS NOT NULL OR next_pos IS NOT NULL) AS filled
FROM v
