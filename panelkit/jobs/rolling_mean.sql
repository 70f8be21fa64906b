-- Trailing 12-row mean, null unless all 12 rows are present and non-null.
WITH {workbook}
SELECT workbook, series, ts, value,
       CASE WHEN count(value) OVER w = 12 THEN avg(value) OVER w END AS mean
FROM wb_panel
WINDOW w AS (PARTITION BY workbook, series ORDER BY ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
