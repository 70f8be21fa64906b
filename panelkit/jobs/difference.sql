-- First difference of every workbook series.
WITH {workbook}
SELECT workbook, series, ts,
       value - lag(value) OVER (PARTITION BY workbook, series ORDER BY ts) AS diff
FROM wb_panel
