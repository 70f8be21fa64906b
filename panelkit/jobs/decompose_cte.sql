ds AS (
    SELECT *, row_number() OVER (PARTITION BY k1, k2 ORDER BY ts) - 1 AS pos,
           count(*) OVER (PARTITION BY k1, k2) AS n, count(value) OVER (PARTITION BY k1, k2) AS nv
    FROM dsrc
),
dt AS (
    SELECT *, CASE WHEN n >= 8 AND nv = n THEN
        (0.5 * lag(value, 2) OVER w + lag(value, 1) OVER w + value + lead(value, 1) OVER w
         + 0.5 * lead(value, 2) OVER w) / 4 END AS trend
    FROM ds WINDOW w AS (PARTITION BY k1, k2 ORDER BY ts)
),
dpm AS (SELECT k1, k2, pos % 4 AS phase, avg(value - trend) AS m FROM dt GROUP BY k1, k2, pos % 4),
dc AS (SELECT k1, k2, avg(m) AS centre FROM dpm GROUP BY k1, k2),
decomposed AS (
    SELECT dt.k1, dt.k2, dt.ts, dt.value, dt.trend,
           CASE WHEN dt.n >= 8 AND dt.nv = dt.n THEN dpm.m - dc.centre END AS seasonal
    FROM dt JOIN dpm ON dpm.k1 = dt.k1 AND dpm.k2 = dt.k2 AND dpm.phase = dt.pos % 4
    JOIN dc ON dc.k1 = dt.k1 AND dc.k2 = dt.k2
)
