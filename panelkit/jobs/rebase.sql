-- Every series indexed to 100 at the row nearest 2015-01-01.
WITH {panel},
d AS (SELECT *, ts - DATE '2015-01-01' AS delta FROM panel),
r AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY abs(delta), delta DESC) AS rn FROM d),
b AS (SELECT code, value AS base FROM r WHERE rn = 1)
SELECT p.code, p.ts, p.value,
       CASE WHEN b.base <> 0 THEN p.value / b.base * 100 END AS "index"
FROM panel p JOIN b USING (code)
