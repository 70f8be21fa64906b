as_ AS (
    SELECT k1, k2, value, row_number() OVER (PARTITION BY k1, k2 ORDER BY ts) - 1 AS i
    FROM asrc WHERE value IS NOT NULL
),
ast AS (SELECT k1, k2, count(*) AS n, avg(value) AS mu, min(value) AS lo, max(value) AS hi
        FROM as_ GROUP BY k1, k2),
ae AS (SELECT a.k1, a.k2, a.i, a.value - s.mu AS e, s.n
       FROM as_ a JOIN ast s ON s.k1 = a.k1 AND s.k2 = a.k2 WHERE s.n >= 2 AND s.lo < s.hi),
aden AS (SELECT k1, k2, n, sum(e * e) AS den FROM ae GROUP BY k1, k2, n),
alags AS (SELECT k1, k2, n, den,
                 unnest(generate_series(0, least(CAST(ceil(log10(n) * 10) AS BIGINT), n // 2))) AS k
          FROM aden),
ar AS (
    SELECT l.k1, l.k2, l.n, l.k, sum(a.e * b.e) / l.den AS r
    FROM alags l JOIN ae a ON a.k1 = l.k1 AND a.k2 = l.k2
    JOIN ae b ON b.k1 = l.k1 AND b.k2 = l.k2 AND b.i = a.i - l.k
    GROUP BY l.k1, l.k2, l.n, l.k, l.den
),
acfb AS (
    SELECT *, CASE WHEN k = 0 THEN 0.0 ELSE 1.959963985 * sqrt((1 + 2 * coalesce(sum(CASE WHEN k > 0 THEN r * r ELSE 0 END)
        OVER (PARTITION BY k1, k2 ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
    FROM ar
)
