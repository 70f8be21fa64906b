-- Per series the row nearest 2015-01-01, a tie going to the later date.
WITH {panel},
d AS (SELECT *, ts - DATE '2015-01-01' AS delta FROM panel),
r AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY abs(delta), delta DESC) AS rn FROM d)
SELECT code, ts, value, CAST(abs(delta) AS INTEGER) AS distance_days FROM r WHERE rn = 1
