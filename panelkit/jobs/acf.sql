-- Autocorrelation by lag with Bartlett's band, every workbook series.
WITH {workbook},
asrc AS (SELECT workbook AS k1, series AS k2, ts, value FROM wb_panel),
{acf}
SELECT k1 AS workbook, k2 AS series, CAST(k AS INTEGER) AS lag, r AS acf, r - band AS lower,
       r + band AS upper
FROM acfb
