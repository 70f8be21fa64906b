-- Classical additive decomposition, period 4, of every quarterly landed series.
WITH {panel},
dsrc AS (SELECT code AS k1, '' AS k2, ts, value FROM panel
         WHERE code IN (SELECT code FROM series_meta WHERE frequency = 'Q')),
{decompose}
SELECT k1 AS code, ts, value, trend, seasonal, value - trend - seasonal AS resid FROM decomposed
