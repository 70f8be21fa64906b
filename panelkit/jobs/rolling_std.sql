-- Trailing 12-row sample standard deviation, null unless all 12 rows are present.
WITH {workbook}
SELECT workbook, series, ts, value,
       CASE WHEN count(value) OVER w = 12 THEN stddev_samp(value) OVER w END AS std
FROM wb_panel
WINDOW w AS (PARTITION BY workbook, series ORDER BY ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
