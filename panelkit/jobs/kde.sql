-- Gaussian kernel density of every workbook series on 1,000 grid points.
WITH {workbook},
v AS (SELECT workbook, series, value FROM wb_panel WHERE value IS NOT NULL),
s AS (
    SELECT workbook, series, count(*) AS n, min(value) AS lo, max(value) AS hi,
           stddev_samp(value) AS sd
    FROM v GROUP BY workbook, series HAVING count(*) >= 2 AND max(value) > min(value)
),
g AS (
    SELECT workbook, series, n, sd * pow(CAST(n AS DOUBLE), -0.2) AS h,
           lo - (hi - lo) / 2 AS a, hi + (hi - lo) / 2 AS b, unnest(generate_series(0, 999)) AS point
    FROM s
),
x AS (SELECT *, CASE WHEN point = 999 THEN b ELSE point * ((b - a) / 999.0) + a END AS x FROM g)
SELECT x.workbook, x.series, CAST(x.point AS INTEGER) AS point, x.x,
       avg(exp(-0.5 * pow((x.x - v.value) / x.h, 2))) / (x.h * sqrt(2 * pi())) AS density
FROM x JOIN v ON v.workbook = x.workbook AND v.series = x.series
GROUP BY x.workbook, x.series, x.point, x.x, x.h
