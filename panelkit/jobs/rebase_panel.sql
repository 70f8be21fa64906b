-- Every series filled by position at both ends and indexed to 100 at the row nearest 2015-01-01.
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
f AS (
    SELECT n.code, n.ts,
        coalesce(n.value,
            CASE WHEN n.prev_pos IS NOT NULL AND n.next_pos IS NOT NULL
                 THEN a.value + (b.value - a.value) * (n.pos - n.prev_pos) / (n.next_pos - n.prev_pos)
                 WHEN n.prev_pos IS NOT NULL THEN a.value
                 ELSE b.value END) AS value
    FROM n LEFT JOIN p a ON a.code = n.code AND a.pos = n.prev_pos
           LEFT JOIN p b ON b.code = n.code AND b.pos = n.next_pos
),
b AS (
    SELECT code, value AS base FROM (
        SELECT *, row_number() OVER (PARTITION BY code ORDER BY abs(ts - DATE '2015-01-01'),
                                     ts - DATE '2015-01-01' DESC) AS rn FROM f) WHERE rn = 1
)
SELECT f.code, f.ts, f.value, CASE WHEN b.base <> 0 THEN f.value / b.base * 100 END AS "index"
FROM f JOIN b USING (code)
