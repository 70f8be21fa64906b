-- Classical additive decomposition, period 4, of every workbook series.
WITH {workbook},
dsrc AS (SELECT workbook AS k1, series AS k2, ts, value FROM wb_panel),
{decompose}
SELECT k1 AS workbook, k2 AS series, ts, value, trend, seasonal, value - trend - seasonal AS resid
FROM decomposed
