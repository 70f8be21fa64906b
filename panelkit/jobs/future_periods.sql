-- The next 20 quarter starts after each workbook series' last date.
WITH {workbook},
l AS (SELECT workbook, series, max(ts) AS last_ts FROM wb_panel GROUP BY workbook, series)
SELECT workbook, series, CAST(s.step AS INTEGER) AS step,
       CAST(date_trunc('quarter', last_ts) + to_months(CAST(3 * s.step AS INTEGER)) AS DATE) AS ts
FROM l CROSS JOIN range(1, 21) AS s(step)
